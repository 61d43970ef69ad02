"""Training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """`doc_id`, `text` and `label` of up to `rows` labelled documents, chosen evenly by a hash of their ids.

    `usable` picks the labels that may be learned from. Equal texts count once, with
    the label of the smallest id, so that copies do not pass for evidence.
    """
    chosen = labels.where(usable & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(rows)  # small enough to broadcast
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    first = F.min(F.struct("doc_id", "label", "text")).alias("row")
    return found.groupBy(F.xxhash64("text")).agg(first).select("row.doc_id", "row.text", "row.label").checkpoint()


def remainder(parts: int) -> Column:
    """`doc_id`'s share of the data: the CRC-32 of its digits, modulo `parts`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
