"""Jobs as they were when events happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recruitflow.functions.timeparts import mark_literal
from recruitflow.operators.events import counted_events
from recruitflow.sources.history import HistoryTable


def clicks_by_version(history: HistoryTable, tracking: DataFrame) -> DataFrame:
    """Every job version with the clicks that fell into its time, and their spend.

    Versions change at exports only, so clicks are first counted per job and the export before
    them; a hot job reaches the join with one row per export.
    """
    exports = F.array(*map(mark_literal, history.exports())).cast("array<timestamp>")
    period = F.array_max(F.filter(exports, lambda t: t <= F.col("ts"))).alias("period")
    clicks = counted_events(tracking, actions=["click"], columns=["create_time", "ts", "job_id", "bid"])
    counts = clicks.groupBy("job_id", period).agg(F.count("*").alias("clicks"), F.sum(F.coalesce("bid", F.lit(0)).cast("long")).alias("spend"))
    versions = history.read()
    within = (F.col("job_id") == F.col("id")) & (F.col("period") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("period") < F.col("valid_to")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return versions.join(counts, within, "left").groupBy(*versions.columns).agg(total("clicks"), total("spend"))
