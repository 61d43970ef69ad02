import numpy as np
from pyspark.sql import functions as F

from recruitflow.llm import one_bit_search
from recruitflow.llm.one_bit_search import nearest


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((900, 24)).astype(np.float32)
    vectors[300:400] = vectors[0]  # many copies of one vector
    odd = [(2000, None), (2100, [0.0] * 24), (2200, [float("nan")] * 24), (2300, [None] * 24), (2400, [1.0] * 3), (2500, [float("inf")] * 24)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS code", "2 AS rank")
    found = nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 900, 100):
        rows = [r for r in found if r.query_id == query]
        distances = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(1))
        expected = [i for i in np.lexsort((np.arange(900), distances)) if i != query][:10]
        assert [r["rank"] for r in rows] == list(range(1, 11)) and all(abs(r.score - distances[r.vec_id]) < 1e-12 for r in rows)
        hits += len(set(expected) & {r.vec_id for r in rows})
    assert len(found) == 90 and hits >= 0.98 * 90


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r["rank"]) for r in nearest(table, F.col("vec_id") == 0).collect()] == [(1, 1), (2, 2)]
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_blocks_of_queries_do_not_stay_in_the_plan(spark, monkeypatch, capsys):
    rng = np.random.default_rng(6)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.standard_normal((60, 8)))], "vec_id long, embedding array<float>")
    whole = nearest(table, F.col("vec_id") < 9, 3).collect()
    monkeypatch.setattr(one_bit_search, "QUERY_BLOCK", 4)
    found = nearest(table, F.col("vec_id") < 9, 3)
    found.explain()
    assert "MapInArrow" not in capsys.readouterr().out
    assert sorted(found.collect()) == sorted(whole) and len(whole) == 27
