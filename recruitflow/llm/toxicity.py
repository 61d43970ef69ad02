"""Toxicity scores from gradient-boosted trees over a few dense features of whole texts.

The features are densities of insulting words, how often these stand near a word
for "you", and the rates of capitals, exclamations and disguised words. Besides
a short fixed list, the insults of every language are learned: words found far
more often in toxic than in other labelled texts. While training, a text's own
label is left out of its words' counts. Trees are fitted on three quarters of
the sample, and isotonic regression turns their output into probabilities on the rest.

Defined results: null and empty texts are scored like any other; with labels of
one class only, or none, every text gets the share of toxic labels (0 without labels).
"""

from __future__ import annotations

import re
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitflow.llm.labelled import labelled_sample

#: Labelled rows that the model is fitted on, at most. They bound the words that it learns.
SAMPLE_ROWS = 12_000
#: Common English insults.
INSULTS = frozenset("idiot stupid moron dumb loser trash garbage scum pathetic worthless disgusting clown fool jerk ugly imbecile".split())
#: Words for "you" and "your" in English, French, German and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer tú ti usted ustedes vosotros su sus".split())
NEAR = 5  # words
WORDS = re.compile(r"\w+").findall
DISGUISED = re.compile(r"[a-zA-Z][0-9@$*!][a-zA-Z]").findall
CAPITALS = bytes(range(65, 91))
CLEAR, STRONG = 3.0, 4.5  # log odds from which a learned word counts as an insult


class Lexicon(NamedTuple):
    words: dict[str, tuple[int, int]]  # toxic and other texts that hold the word
    toxic: int
    other: int

    def odds(self, word: str, label: int | None) -> float:
        """Log odds of a word between toxic and other texts, without the text of a given label itself."""
        toxic, other = self.words[word]
        return log((toxic - (label == 1) + 0.5) / (self.toxic + 1)) - log((other - (label == 0) + 0.5) / (self.other + 1))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """The words of `sample` (text, label) that tell toxic texts best."""
    sizes = dict(sample.groupBy("label").count().collect())
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}_]+"))).alias("word")).where("word <> ''")
    toxic, other = F.sum("label"), F.sum(1 - F.col("label"))
    found = words.groupBy("word").agg(toxic.alias("toxic"), other.alias("other")).where("toxic >= 3")
    lexicon = Lexicon({}, sizes.get(1, 0), sizes.get(0, 0))
    odds = F.log((F.col("toxic") + 0.5) / (lexicon.toxic + 1)) - F.log((F.col("other") + 0.5) / (lexicon.other + 1))
    return lexicon._replace(words={r.word: (r.toxic, r.other) for r in found.where(odds >= CLEAR).collect()})


def describe(text: str, lexicon: Lexicon, label: int | None = None) -> list[float]:
    """The dense features of a text."""
    words = WORDS(text.lower())
    per = 1000 / max(len(words), 1)
    known = {w: lexicon.odds(w, label) for w in lexicon.words.keys() & set(words)}
    insults = INSULTS | {w for w, odds in known.items() if odds >= STRONG}
    at = [i for i, w in enumerate(words) if w in insults] if not insults.isdisjoint(words) else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(i - NEAR, 0) : i + NEAR + 1]) for i in at)
    raw = text.encode()
    return [
        len(at) * per, float(len(at)), sum(w in INSULTS for w in words) * per if at else 0.0,
        sum(odds >= CLEAR for odds in known.values()) * per, max(known.values(), default=0.0), near * per,
        (len(raw) - len(raw.translate(None, CAPITALS))) / max(len(raw), 1),
        (text.count("!") + text.count("?")) * per, len(DISGUISED(text)) * per, log(len(words) + 1),
    ]


def features(text: Column, lexicon: Lexicon, label: Column | None = None) -> Column:
    def dense(texts: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array([describe(t.as_py() or "", lexicon, y.as_py()) for t, y in zip(texts, labels)], pa.list_(pa.float64()))

    dense.__annotations__ = {"texts": pa.Array, "labels": pa.Array, "return": pa.Array}
    return F.arrow_udf(dense, "array<double>")(text, F.lit(None).cast("int") if label is None else label)


class ToxicityModel(NamedTuple):
    share: float  # of toxic labels
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """`row`, a struct of the columns of `documents`, and `toxicity`, the chance that the text is toxic."""
        rows = documents.select(F.struct("*").alias("row"))
        if self.trees is None:
            return rows.withColumn("toxicity", F.lit(self.share))
        described = rows.withColumn("features", array_to_vector(features(F.col("row")[text], self.lexicon)))
        return _calibrated(self.trees, self.calibration, described).select("row", F.col("toxicity").cast("double"))


def _calibrated(trees: GBTClassificationModel, calibration: IsotonicRegressionModel, described: DataFrame) -> DataFrame:
    return calibration.transform(_raw(trees, described))


def _raw(trees: GBTClassificationModel, described: DataFrame) -> DataFrame:
    return trees.transform(described).withColumn("raw", vector_to_array("probability")[1])


def fit(documents: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the rows of `labels` (doc_id, toxic) that `usable` picks."""
    sample = labelled_sample(documents, labels, "toxic", usable, sample_rows)
    lexicon = learn_lexicon(sample)
    count = lexicon.toxic + lexicon.other
    if not lexicon.toxic or not lexicon.other:
        return ToxicityModel(lexicon.toxic / count if count else 0.0)
    described = sample.select(
        F.col("label").cast("double").alias("label"), array_to_vector(features(F.col("text"), lexicon, F.col("label"))).alias("features"), (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)) == 0).alias("held"),
    ).repartition(2).checkpoint()  # a few numbers per sampled row
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1).setThresholds([0.5, 0.5]).fit(described.where("not held"))
    held = _raw(trees, described.where("held" if described.where("held").count() else "not held"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="toxicity").fit(held.select("raw", "label"))
    return ToxicityModel(lexicon.toxic / count, lexicon, trees, calibration)
