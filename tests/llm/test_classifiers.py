import random

import numpy as np
from pyspark.sql import functions as F

from recruitflow.llm import quality, toxicity
from recruitflow.llm.labelled import labelled_sample, remainder
from tests.llm.odd_rows import ROWS, documents


def examples(spark):
    """Made-up texts: toxic ones hold one of three invented insults or a common one, bad ones repeat symbols."""
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(100, 900):
        words = [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('rstn')}{rng.randint(0, 9)}" for _ in range(60)]
        toxic, good = int(i % 5 == 0), int(i % 3 != 0)
        if toxic:
            words[rng.randrange(60)] = rng.choice(["zarguk", "vompel", "idiot", "plonx"])
        texts.append((i, " ".join(words) if good else " ".join(w + "%%%" for w in words)))
        labels.append((i, good, toxic))
    return documents(spark, ROWS + texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def share_right(scores, labels, label):
    judged = scores.where("held").join(labels, "doc_id")
    return judged.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col(label)).cast("int"))).first()[0]


def test_toxicity_on_held_out_rows(spark):
    docs, labels = examples(spark)
    scored = toxicity.fit(docs, labels, remainder(4) != 2).score(docs)
    assert scored.select("row.*").columns == docs.columns and scored.count() == docs.count()
    assert scored.where("toxicity IS NULL OR toxicity < 0 OR toxicity > 1").count() == 0
    assert share_right(scored.select("row.doc_id", F.col("toxicity").alias("score")).withColumn("held", remainder(4) == 2), labels, "toxic") > 0.95


def test_quality_on_held_out_rows(spark):
    docs, labels = examples(spark)
    scored = docs.select("doc_id", quality.fit(docs, labels, remainder(5) != 0).score(F.col("text")).alias("score"))
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0 and scored.count() == docs.count()
    assert share_right(scored.withColumn("held", remainder(5) == 0), labels, "quality") > 0.95


def test_labels_of_one_class_or_none(spark):
    docs, labels = examples(spark)
    for some, expected in ((labels.where("toxic = 0 AND quality = 1"), (0.0, 1.0)), (labels.limit(0), (0.0, 0.0))):
        assert {r.toxicity for r in toxicity.fit(docs, some, F.lit(True)).score(docs).collect()} == {expected[0]}
        model = quality.fit(docs, some, F.lit(True))
        assert {r.s for r in docs.select(model.score(F.col("text")).alias("s")).collect()} == {expected[1]}


def test_of_equal_texts_the_smallest_id_counts(spark):
    docs = documents(spark, [(3, "same"), (1, "same"), (2, "same"), (4, "other")]).repartition(4)
    labels = spark.createDataFrame([(3, 0, 0), (1, 1, 1), (2, 0, 0), (4, 0, 0)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, labelled_sample(docs, labels, "toxic", F.lit(True), 10).collect())) == [(1, "same", 1), (4, "other", 0)]


def test_dual_coordinate_descent_reaches_the_best_weights():
    rng = np.random.default_rng(3)
    dense = rng.normal(size=(60, 4))
    signs = np.where(dense @ [1, -2, 0.5, 0] + rng.normal(size=60) > 0, 1.0, -1.0)
    loss = lambda w: w @ w / 2 + np.maximum(1 - signs * (dense @ w), 0).sum()
    found = quality.dual_coordinate_descent([(np.arange(4), row) for row in dense], signs, 4, rounds=2000)
    assert all(loss(found) <= loss(found + step * rng.normal(size=4)) + 1e-4 for step in (1, 0.1, 0.01, 0.001) for _ in range(200))


def test_long_texts_bound_the_sample(spark):
    docs, labels = examples(spark)
    model = quality.fit(docs, labels, F.lit(True), sample_bytes=200_000)
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score")).withColumn("held", F.lit(True))
    assert model.weights is not None and share_right(scored, labels, "quality") > 0.95


def test_no_documents_to_learn_quality_from(spark):
    docs, labels = examples(spark)
    model = quality.fit(docs.limit(0), labels, F.lit(True))
    assert {r.s for r in docs.select(model.score(F.col("text")).alias("s")).collect()} == {0.0}
