"""Jobs that apply the operators to the tables `documents`, `pages`, `embeddings`, `benchmark` and `labels`.

Each takes the session and the folder of the tables, and returns one row per
document, page or neighbour with counts and digests of what the operator gave.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.llm import byte_pairs, decontaminate, one_bit_search, quality, ranked_search, secret_scan, simhash, token_files, toxicity, url_rules, warc, word_languages
from recruitflow.llm.labelled import remainder
from recruitflow.llm.url_rules import Rule
from recruitflow.session import ensure_checkpoint_dir, work_dir

URL_RULES = [Rule(True, "org/"), Rule(False, "example.org/es/"), Rule(False, "example.org/en/1"), Rule(True, "com/fr/"), Rule(False, "com/de/")]
#: The score from which a text counts as toxic, or as good.
LEAST_SCORE = 0.3
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Store all pages as WARC records, repeated payloads once, and list the records read back."""
    archives = warc.write_archives(_table(spark, base, "pages"), work_dir(spark, "archives"))
    return warc.read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Count the secrets in every document, and list where they stand."""
    found = secret_scan.find_secrets(_table(spark, base, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("row.doc_id"), *(count(p.kind) for p in secret_scan.PATTERNS),
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(secret_scan.merge_spans(F.col("known"), F.col("suspected"))).alias("spans"),
    )


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page's URL by the rules, or by the model that they train."""
    return url_rules.judge(_table(spark, base, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark items found in documents."""
    return decontaminate.contaminated(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def byte_pair_round_trip(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken", tokenizers)
    coded = _table(spark, base, "documents").select("doc_id", byte_pairs.encode_and_decode(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's toxicity; a quarter of the labels is held out."""
    documents = _table(spark, base, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, _table(spark, base, "labels"), remainder(4) != 2)
    scored = model.score(documents).select("row.doc_id", F.col("toxicity").alias("score"))
    return scored.select("doc_id", (remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return one_bit_search.nearest(_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def token_archive(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, and list the documents read back."""
    files = token_files.write_tokens(_table(spark, base, "documents"), work_dir(spark, "tokens"), _tokenizer("word_bpe_49k.json", tokenizers), END_OF_DOCUMENT)
    return token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out."""
    documents = _table(spark, base, "documents")
    model = quality.fit(documents, _table(spark, base, "labels"), remainder(5) != 0)
    scored = documents.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Tell every document's language; a quarter of the known ones is held out."""
    documents = _table(spark, base, "documents").select("doc_id", "text", "lang")
    judged = documents.select("doc_id", word_languages.fit(documents, remainder(4) != 2).identify(F.col("text")).alias("found"))
    return judged.select("doc_id", (remainder(4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that rank highest for the terms of each benchmark item."""
    return ranked_search.ranked(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
