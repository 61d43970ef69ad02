"""Keeping the warehouse fact current: refresh cycles, compaction, merges and rebuilds.

A refresh cycle reads the fact's mark, checks the event table for newer rows
(count and stamp in one pass), bounds the batch above by its stamp's second so
that rows landing during the load wait for the next cycle, and appends the
batch's hourly rows. The cursor is strict and per second, as the warehouse
expects: a row timed in or before the mark's second is never loaded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.functions.numbers import ratio_half_up
from recruitflow.functions.timeparts import (
    after_mark_second, at_or_before_mark_second, from_micros, mark_literal, utc_date,
)
from recruitflow.operators import fact as FT
from recruitflow.operators import metrics as M
from recruitflow.operators.events import counted_events, with_grain
from recruitflow.plans.scans import read_mark
from recruitflow.schemas import COUNTED_ACTIONS, EVENT_DATE, FACT_COLUMNS, GRAIN
from recruitflow.session import ensure_checkpoint_dir
from recruitflow.sources.fact_table import FactTable
from recruitflow.sources.tables import TableSet


@dataclass
class CyclePlan:
    """What one refresh cycle will load: its lower mark, stamp and fact rows (None when idle)."""

    mark: dt.datetime
    stamp: dt.datetime | None
    rows: DataFrame | None


def since_mark(tracking: DataFrame, mark: dt.datetime) -> DataFrame:
    """Events timed after the mark's second.

    On an event table partitioned by event date, the implied date bound lets
    Spark skip older partitions without listing their files.
    """
    batch = tracking.where(after_mark_second("ts", mark))
    if EVENT_DATE in tracking.columns:
        batch = batch.where(F.col(EVENT_DATE) >= F.lit(mark.date()))
    return batch


def plan_cycle(tracking: DataFrame, job: DataFrame, mark: dt.datetime,
               label: str = FT.DEFAULT_SOURCE_LABEL) -> CyclePlan:
    """Plans the cycle after `mark`: one pass finds the stamp and whether anything counts."""
    batch = since_mark(tracking, mark)
    stats = batch.agg(
        F.unix_micros(F.max("ts")).alias("stamp"),
        F.count_if(F.col("custom_track").isin(list(COUNTED_ACTIONS))).alias("counted"),
    ).first()
    if stats["stamp"] is None or stats["counted"] == 0:
        return CyclePlan(mark, None, None)
    stamp = from_micros(stats["stamp"])
    bounded = batch.where(at_or_before_mark_second("ts", stamp))
    rows = FT.build_hourly_fact(bounded, job, stamp=mark_literal(stamp), label=label)
    return CyclePlan(mark, stamp, rows)


def run_cycle(tracking: DataFrame, job: DataFrame, fact: FactTable,
              label: str = FT.DEFAULT_SOURCE_LABEL) -> CyclePlan:
    """One refresh cycle against a stored fact; writes nothing when there is nothing new.

    Returns the plan; `stamp` is None when the cycle appended nothing.
    """
    plan = plan_cycle(tracking, job, fact.mark(), label)
    if plan.rows is None or not fact.append(plan.rows, planned_mark=plan.mark):
        return CyclePlan(plan.mark, None, None)
    return CyclePlan(plan.mark, plan.stamp, fact.rows_of_load(plan.stamp, after=plan.mark))


def run_until_idle(tracking: DataFrame, job: DataFrame, fact: FactTable) -> int:
    """Runs cycles until one appends nothing; returns the number of appending cycles."""
    cycles = 0
    while run_cycle(tracking, job, fact).stamp is not None:
        cycles += 1
    return cycles


def compacted(fact: DataFrame) -> DataFrame:
    """The fact's merged totals: one row per grain, mark unchanged, re-summing is a no-op."""
    return M.merged_totals(fact)


def of_dates(dates: list[dt.date | None]) -> Column:
    """Whether a fact row's date is one of these, null included; Spark reads only those dates' folders."""
    return F.col("dates").isin([d for d in dates if d is not None]) | (F.col("dates").isNull() & F.lit(None in dates))


def compact(fact: FactTable) -> None:
    """Replaces stored partials with their merged totals in one step; dates that hold them already stay as they are."""
    before = fact.snapshot()
    stored = fact.read(before)
    wrong_bid = ~F.col("bid_set").eqNullSafe(ratio_half_up("spend_hour", "clicks"))
    grains = stored.groupBy(*GRAIN).agg((F.count(F.lit(1)) > 1).alias("several"), F.bool_or(wrong_bid).alias("wrong_bid"))
    due = grains.where("several OR wrong_bid").select("dates").distinct().collect()  # at most one row per day
    if due:
        fact.replace_dates(compacted(stored.where(of_dates([r.dates for r in due]))), made_from=before)


def _add(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(a, F.lit(0).cast("long")) + F.coalesce(b, F.lit(0).cast("long")))


def merge_into_totals(totals: DataFrame, cycle_rows: DataFrame) -> DataFrame:
    """Adds one cycle's hourly rows to stored totals by grain; new grains are inserted."""
    s = totals.alias("s")
    c = cycle_rows.alias("c")
    joined = s.join(c, GRAIN, "full")
    touched = F.col("c.lastest_update_time").isNotNull()
    counts = {k: _add(F.col(f"s.{k}"), F.col(f"c.{k}")) for k in
              ("disqualified_application", "qualified_application", "conversion", "clicks", "spend_hour")}
    merged = joined.select(
        *GRAIN,
        F.when(touched, F.col("c.company_id")).otherwise(F.col("s.company_id")).alias("company_id"),
        *[v.alias(k) for k, v in counts.items()],
        F.when(touched, F.col("c.sources")).otherwise(F.col("s.sources")).alias("sources"),
        F.when(touched, F.col("c.lastest_update_time")).otherwise(F.col("s.lastest_update_time"))
        .alias("lastest_update_time"),
    )
    return merged.withColumn("bid_set", ratio_half_up("spend_hour", "clicks")).select(*FACT_COLUMNS)


def merge_cycle(tracking: DataFrame, job: DataFrame, totals: FactTable) -> CyclePlan:
    """Upserts one refresh cycle into a compacted fact, reading and rewriting only the dates it touches.

    All rewritten dates are replaced in one step; rerunning finds the mark
    already advanced and changes nothing.
    """
    before = totals.snapshot()
    plan = plan_cycle(tracking, job, before.latest_stamp)
    if plan.rows is None:
        return plan
    ensure_checkpoint_dir(totals.spark)
    cycle_rows = plan.rows.checkpoint(eager=True)
    touched = [r.dates for r in cycle_rows.select("dates").distinct().collect()]  # at most one row per day
    totals.replace_dates(merge_into_totals(totals.read(before).where(of_dates(touched)), cycle_rows), made_from=before)
    return plan


def rebuilt_dates(fact: DataFrame, tracking: DataFrame, job: DataFrame,
                  first: dt.date, last: dt.date, mark: dt.datetime | None = None) -> DataFrame:
    """The fact with dates in [first, last] recomputed from events up to the fact's mark.

    Rows of other dates are kept unchanged; rebuilt rows carry the mark as their
    stamp so the next refresh starts where it would have.
    """
    mark = mark or read_mark(fact)
    in_range = (utc_date("ts") >= F.lit(first)) & (utc_date("ts") <= F.lit(last))
    events = tracking.where(F.col("ts").isNotNull() & at_or_before_mark_second("ts", mark) & in_range)
    rebuilt = FT.shape_fact(FT.with_company(M.hourly_funnel_metrics(events), job), mark_literal(mark))
    kept = fact.where((F.col("dates") < F.lit(first)) | (F.col("dates") > F.lit(last)))
    return kept.select(*FACT_COLUMNS).unionByName(rebuilt)


def rebuild_dates(fact: FactTable, tracking: DataFrame, job: DataFrame, first: dt.date, last: dt.date) -> None:
    """Recomputes a date range and replaces it in one step; dates without events end up empty."""
    before = fact.snapshot()
    new = rebuilt_dates(fact.read(before), tracking, job, first, last, mark=before.latest_stamp).where(
        (F.col("dates") >= F.lit(first)) & (F.col("dates") <= F.lit(last)))
    fact.replace_dates(new, first, last, made_from=before)


def with_current_company(fact: DataFrame, job: DataFrame) -> DataFrame:
    """Stored fact rows with company_id replaced by each job's current company."""
    lookup = job.select(F.col("id").alias("job_id"), F.col("company_id").alias("_company"))
    return fact.join(lookup, "job_id", "left").select(
        *[F.col("_company").alias(c) if c == "company_id" else F.col(c) for c in FACT_COLUMNS])


def reconciliation(fact: DataFrame, tracking: DataFrame) -> DataFrame:
    """Grains where the stored fact's totals differ from a fresh count of events up to its mark."""
    mark = read_mark(fact)
    stored = fact.repartition(*GRAIN).dropDuplicates().groupBy(*GRAIN).agg(
        F.sum("clicks").alias("fact_clicks"), F.sum("spend_hour").alias("fact_spend"),
        F.sum("conversion").alias("fact_conversion"), F.sum("qualified_application").alias("fact_qualified"),
        F.sum("disqualified_application").alias("fact_disqualified"))
    events = with_grain(counted_events(tracking.where(at_or_before_mark_second("ts", mark))))
    fresh = events.groupBy(*GRAIN).agg(
        F.count_if(F.col("custom_track") == "click").alias("event_clicks"),
        F.sum(F.when(F.col("custom_track") == "click", F.col("bid").cast("long")).otherwise(0)).alias("event_spend"),
        F.count_if(F.col("custom_track") == "conversion").alias("event_conversion"),
        F.count_if(F.col("custom_track") == "qualified").alias("event_qualified"),
        F.count_if(F.col("custom_track") == "unqualified").alias("event_disqualified"))
    pairs = ["clicks", "spend", "conversion", "qualified", "disqualified"]
    joined = stored.join(fresh, GRAIN, "full")
    zero = F.lit(0).cast("long")
    cols = []
    for p in pairs:
        cols += [F.coalesce(F.col(f"fact_{p}"), zero).alias(f"fact_{p}"),
                 F.coalesce(F.col(f"event_{p}"), zero).alias(f"event_{p}")]
    out = joined.select(*GRAIN, *cols)
    differs = F.lit(False)
    for p in pairs:
        differs = differs | (F.col(f"fact_{p}") != F.col(f"event_{p}"))
    return out.where(differs)


def refresh_fact_company(spark: SparkSession, base: str) -> DataFrame:
    """Stored fact rows re-enriched with each job's current company."""
    t = TableSet(spark, base)
    return with_current_company(t.fact_partials(), t.job())


def fact_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Grains where the stored fact and a fresh count from events disagree."""
    t = TableSet(spark, base)
    return reconciliation(t.fact_partials(), t.tracking())


# DuckDB SQL stating what the pure refresh reports return, over views named after the tables.
REFRESH_FACT_COMPANY_SQL = """
SELECT f.job_id, f.dates, f.hours, f.publisher_id, j.company_id, f.campaign_id, f.group_id,
       f.disqualified_application, f.qualified_application, f.conversion, f.clicks, f.bid_set, f.spend_hour,
       f.sources, f.lastest_update_time
FROM fact_partials f LEFT JOIN job j ON j.id = f.job_id
"""

FACT_RECONCILIATION_SQL = """
WITH m AS (SELECT date_trunc('second', max(lastest_update_time)) AS mark FROM fact_partials),
f AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         coalesce(sum(clicks), 0) AS fc, coalesce(sum(spend_hour), 0) AS fs, coalesce(sum(conversion), 0) AS fv,
         coalesce(sum(qualified_application), 0) AS fq, coalesce(sum(disqualified_application), 0) AS fd
  FROM (SELECT DISTINCT * FROM fact_partials) GROUP BY ALL
),
ev AS (
  SELECT DISTINCT create_time, custom_track, coalesce(bid, 0) AS bid, coalesce(job_id, 0) AS job_id,
         CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE) AS dates,
         CAST(floor(epoch(ts) / 3600) % 24 AS INTEGER) AS hours,
         coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
         coalesce(group_id, 0) AS group_id
  FROM tracking, m
  WHERE ts IS NOT NULL AND date_trunc('second', ts) <= m.mark
    AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
),
e AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         count(*) FILTER (WHERE custom_track = 'click') AS ec,
         coalesce(sum(bid) FILTER (WHERE custom_track = 'click'), 0) AS es,
         count(*) FILTER (WHERE custom_track = 'conversion') AS ev,
         count(*) FILTER (WHERE custom_track = 'qualified') AS eq,
         count(*) FILTER (WHERE custom_track = 'unqualified') AS ed
  FROM ev GROUP BY ALL
),
j AS (
  SELECT coalesce(f.job_id, e.job_id) AS job_id, coalesce(f.dates, e.dates) AS dates,
         coalesce(f.hours, e.hours) AS hours, coalesce(f.publisher_id, e.publisher_id) AS publisher_id,
         coalesce(f.campaign_id, e.campaign_id) AS campaign_id, coalesce(f.group_id, e.group_id) AS group_id,
         CAST(coalesce(fc, 0) AS BIGINT) AS fact_clicks, CAST(coalesce(ec, 0) AS BIGINT) AS event_clicks,
         CAST(coalesce(fs, 0) AS BIGINT) AS fact_spend, CAST(coalesce(es, 0) AS BIGINT) AS event_spend,
         CAST(coalesce(fv, 0) AS BIGINT) AS fact_conversion, CAST(coalesce(ev, 0) AS BIGINT) AS event_conversion,
         CAST(coalesce(fq, 0) AS BIGINT) AS fact_qualified, CAST(coalesce(eq, 0) AS BIGINT) AS event_qualified,
         CAST(coalesce(fd, 0) AS BIGINT) AS fact_disqualified, CAST(coalesce(ed, 0) AS BIGINT) AS event_disqualified
  FROM f FULL JOIN e USING (job_id, dates, hours, publisher_id, campaign_id, group_id)
)
SELECT * FROM j
WHERE fact_clicks <> event_clicks OR fact_spend <> event_spend OR fact_conversion <> event_conversion
   OR fact_qualified <> event_qualified OR fact_disqualified <> event_disqualified
"""
