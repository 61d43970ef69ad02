"""Turn raw documents into a token corpus: drop toxic texts, near duplicates and benchmark leaks, mask secrets, encode.

Each stage takes the session, its documents and the folder of the other tables.
All but the last return the columns of the documents. `run` writes each stage's
result as Parquet, so a lost executor or a later failure never repeats earlier stages.

Documents with null or empty texts are near duplicates of each other and pass every other
filter. Those without an id are duplicates only of equal texts. An empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.llm import byte_pairs, decontaminate, secret_scan, simhash, toxicity
from recruitflow.llm.labelled import remainder
from recruitflow.session import ensure_checkpoint_dir, work_dir

#: The chance of toxicity from which a document goes.
TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score all texts and keep those that are unlikely to be toxic; a quarter of the labels stays unseen, to judge the model."""
    ensure_checkpoint_dir(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), remainder(4) != 2)
    return model.score(docs).where(F.col("toxicity") < TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near duplicates the document with the smallest id."""
    ensure_checkpoint_dir(spark)
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", "text", byte_pairs.encode_and_decode(F.col("text"), ranks).alias("coded"))
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "text", "coded.*").select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
