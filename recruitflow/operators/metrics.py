"""Hourly funnel metrics and merging of stored partials.

The rollup is one conditional aggregate over the counted events: a single
shuffle on the grain, with Spark's partial aggregation absorbing hot keys on
the map side. Counts use `sum(when(...))` so an absent metric is null, not 0.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitflow.functions.numbers import ratio_half_up
from recruitflow.operators.events import counted_events, with_grain
from recruitflow.schemas import FACT_COLUMNS, GRAIN

# Fact metric column -> the action it counts.
ACTION_COUNTS = {
    "disqualified_application": "unqualified",
    "qualified_application": "qualified",
    "conversion": "conversion",
    "clicks": "click",
}


def count_of(action: str) -> Column:
    """Number of events of `action`; null when there are none."""
    return F.sum(F.when(F.col("custom_track") == action, F.lit(1).cast("long")))


def spend_of(action: str = "click") -> Column:
    """Sum of bids of `action` events (bids already zero-filled); null when there are none."""
    return F.sum(F.when(F.col("custom_track") == action, F.col("bid").cast("long")))


def funnel_from_grain(events: DataFrame, keys: list[str] = GRAIN) -> DataFrame:
    """All six hourly metrics per grain from grain-shaped events, in one aggregate."""
    agg = events.groupBy(*keys).agg(
        *(count_of(a).alias(name) for name, a in ACTION_COUNTS.items()),
        spend_of("click").alias("spend_hour"),
    )
    return agg.select(
        *keys,
        "disqualified_application", "qualified_application", "conversion", "clicks",
        ratio_half_up("spend_hour", "clicks").alias("bid_set"),
        "spend_hour",
    )


def hourly_funnel_metrics(tracking: DataFrame, dedup: bool = True) -> DataFrame:
    """Hourly clicks, bid, spend, conversions and applications per grain."""
    return funnel_from_grain(with_grain(counted_events(tracking, dedup=dedup)))


def click_bid_metrics(tracking: DataFrame) -> DataFrame:
    """Per grain: clicks, their average bid (null as 0, half up to 2 places) and spend."""
    clicks = with_grain(counted_events(tracking, actions=["click"]))
    agg = clicks.groupBy(*GRAIN).agg(
        F.sum(F.col("bid").cast("long")).alias("spend_hour"),
        F.count(F.lit(1)).alias("clicks"),
    )
    return agg.select(*GRAIN, ratio_half_up("spend_hour", "clicks").alias("bid_set"), "spend_hour", "clicks")


def action_counts(tracking: DataFrame, actions=("conversion", "qualified", "unqualified")) -> DataFrame:
    """Per action and grain: the number of events of that action."""
    ev = with_grain(counted_events(tracking, actions=actions))
    return ev.groupBy("custom_track", *GRAIN).agg(F.count(F.lit(1)).alias("events"))


def metric_tables(tracking: DataFrame) -> list[DataFrame]:
    """Separate click, conversion, qualified and unqualified metric tables per grain.

    Each table keeps only the grains where its action occurred. They are cut from
    one shared aggregate by filters on its outputs, so Spark scans and shuffles
    the events once and reuses that exchange for all four tables.
    """
    per_grain = funnel_from_grain(with_grain(counted_events(tracking)))
    clicks = per_grain.where(F.col("clicks").isNotNull()).select(*GRAIN, "clicks", "bid_set", "spend_hour")
    tables = [clicks]
    for name in ("conversion", "qualified_application", "disqualified_application"):
        tables.append(per_grain.where(F.col(name).isNotNull()).select(*GRAIN, name))
    return tables


def join_metrics_full_outer(tables: list[DataFrame], keys: list[str] = GRAIN) -> DataFrame:
    """Combines metric tables by full outer joins on the keys; absent metrics stay null."""
    return functools.reduce(lambda a, b: a.join(b, keys, "full"), tables)


def funnel_metrics_by_join(tracking: DataFrame) -> DataFrame:
    """The funnel combined from the four per-action metric tables by full outer joins.

    Equal to `hourly_funnel_metrics` row for row.
    """
    joined = join_metrics_full_outer(metric_tables(tracking))
    return joined.select(*GRAIN, "clicks", "bid_set", "spend_hour", "conversion",
                         "qualified_application", "disqualified_application")


def exact_once(fact: DataFrame) -> DataFrame:
    """Drops exact repeats of fact rows (a retried append writes its rows twice)."""
    return fact.dropDuplicates()


def merged_totals(fact: DataFrame, keys: list[str] = GRAIN) -> DataFrame:
    """Exact repeats dropped and partials merged per grain, with one shuffle.

    Repeats share their grain, so hashing the rows once by the grain serves both
    the repeat removal and the merge. A grain holds at most one partial per load,
    so no task receives more than that.
    """
    return merge_partials(fact.repartition(*keys).dropDuplicates(), keys)


def merge_partials(fact: DataFrame, keys: list[str] = GRAIN) -> DataFrame:
    """Merges appended partial rows into one total row per grain.

    Counts and spend are summed (null when every partial is null) and bid_set is
    recomputed from the sums, never averaged. company_id comes from the partial
    with the latest stamp, the largest if several share it; sources prefers the exact label 'Cassandra'.
    """
    latest = F.max_by("company_id", F.struct("lastest_update_time", "company_id"))
    agg = fact.groupBy(*keys).agg(
        latest.alias("company_id"),
        F.sum("disqualified_application").alias("disqualified_application"),
        F.sum("qualified_application").alias("qualified_application"),
        F.sum("conversion").alias("conversion"),
        F.sum("clicks").alias("clicks"),
        F.sum("spend_hour").alias("spend_hour"),
        F.collect_set("sources").alias("_labels"),
        F.max("lastest_update_time").alias("lastest_update_time"),
    )
    merged = agg.select(
        *keys, "company_id", "disqualified_application", "qualified_application", "conversion", "clicks",
        ratio_half_up("spend_hour", "clicks").alias("bid_set"), "spend_hour",
        F.when(F.array_contains("_labels", "Cassandra"), F.lit("Cassandra"))
        .otherwise(F.array_min("_labels")).alias("sources"),
        "lastest_update_time",
    )
    return merged.select(*[c for c in FACT_COLUMNS if c in merged.columns])
