"""Dashboards and data-quality reports over the event table and the dimensions.

Every report aggregates events before it joins a dimension, so a hot job or
publisher is absorbed by the map-side partial aggregate and the join sees one
row per key (and time, where that matters) instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recruitflow.functions.numbers import ratio_half_up
from recruitflow.functions.timeparts import parse_export_datetime, utc_date, utc_hour, utc_hour_start
from recruitflow.operators.events import counted_events, one_per_event, timed
from recruitflow.schemas import COUNTED_ACTIONS, KNOWN_ACTIONS
from recruitflow.sources.tables import TableSet


def _count(action: str) -> Column:
    return F.count_if(F.col("custom_track") == action)


def _click_spend() -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("custom_track") == "click", F.coalesce(F.col("bid"), F.lit(0)).cast("long"))),
        F.lit(0).cast("long"),
    )


def _daily_counts(events: DataFrame, key: str) -> DataFrame:
    ev = events.select(F.coalesce(F.col(key), F.lit(0).cast("long")).alias(key),
                       utc_date("ts").alias("dates"), "custom_track", "bid")
    return ev.groupBy(key, "dates").agg(
        _count("click").alias("clicks"),
        _click_spend().alias("spend"),
        _count("conversion").alias("conversions"),
        _count("qualified").alias("qualified"),
        _count("unqualified").alias("disqualified"),
    )


def daily_publisher_performance(spark: SparkSession, base: str) -> DataFrame:
    """Daily clicks, spend, average bid, conversions and applications per publisher, with its name."""
    t = TableSet(spark, base)
    daily = _daily_counts(counted_events(t.tracking()), "publisher_id")
    names = t.publisher().select(F.col("id").alias("publisher_id"), "publisher_name")
    return daily.join(names, "publisher_id", "left").select(
        "publisher_id", "dates", "publisher_name", "clicks", "spend",
        ratio_half_up("spend", "clicks").alias("bid_set"), "conversions", "qualified", "disqualified")


def campaign_daily_performance(spark: SparkSession, base: str) -> DataFrame:
    """Daily clicks, spend, conversions and applications per campaign as recorded on the event."""
    daily = _daily_counts(counted_events(TableSet(spark, base).tracking()), "campaign_id")
    return daily.select("campaign_id", "dates", "clicks", "spend", "conversions", "qualified", "disqualified")


def _clicks(tracking: DataFrame) -> DataFrame:
    return counted_events(tracking, actions=["click"])


def company_daily_spend(spark: SparkSession, base: str) -> DataFrame:
    """Daily clicks and spend per company, reached through each click's job."""
    t = TableSet(spark, base)
    per_job = (_clicks(t.tracking())
               .groupBy("job_id", utc_date("ts").alias("dates"))
               .agg(F.count(F.lit(1)).alias("clicks"),
                    F.sum(F.coalesce(F.col("bid"), F.lit(0)).cast("long")).alias("spend")))
    lookup = t.job().select(F.col("id").alias("job_id"), "company_id").where(F.col("job_id") != 0)
    with_company = per_job.join(lookup, "job_id", "left")
    return (with_company.groupBy("company_id", "dates")
            .agg(F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend")))


def campaign_budget_usage(spark: SparkSession, base: str) -> DataFrame:
    """Click spend of each campaign over the whole event table against its total budget."""
    t = TableSet(spark, base)
    per_campaign = (_clicks(t.tracking()).where(F.col("campaign_id").isNotNull())
                    .groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("clicks"),
                         F.sum(F.coalesce(F.col("bid"), F.lit(0)).cast("long")).alias("spend")))
    campaigns = t.campaign().select(F.col("id").alias("campaign_id"), "budget_total")
    joined = campaigns.join(per_campaign, "campaign_id", "left")
    spend = F.coalesce(F.col("spend"), F.lit(0).cast("long"))
    return joined.select(
        "campaign_id", "budget_total",
        F.coalesce(F.col("clicks"), F.lit(0).cast("long")).alias("clicks"),
        spend.alias("spend"),
        F.when(F.col("budget_total") != 0, spend / F.col("budget_total")).alias("budget_used"),
    )


def budget_exhaustion(spark: SparkSession, base: str) -> DataFrame:
    """When click spend used up the budget of each campaign and job group, and what was still spent afterwards.

    Running totals are taken within each hour and added to those of the hours before,
    so that a campaign with most of the clicks isn't summed up in one task.
    """
    t = TableSet(spark, base)
    budgets = t.campaign().select(F.lit("campaign").alias("level"), "id", F.col("budget_total").alias("budget")).unionAll(
        t.job_group().select(F.lit("group"), "id", "budget_group")).where("budget > 0")
    owners = F.array(*(F.struct(F.lit(level).alias("level"), F.col(c).alias("id"))
                       for level, c in (("campaign", "campaign_id"), ("group", "group_id"))))
    clicks = (_clicks(t.tracking()).select("ts", "bid", F.inline(owners)).where("id IS NOT NULL")
              .groupBy("level", "id", utc_hour_start("ts").alias("hour"), "ts")
              .agg(F.count(F.lit(1)).alias("clicks"), F.coalesce(F.sum("bid"), F.lit(0)).alias("spend")))

    key = ["level", "id"]
    hours = clicks.groupBy(*key, "hour").agg(F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"))
    before = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select(*key, "hour", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("clicks", "spend")))
    within = Window.partitionBy(*key, "hour").orderBy("ts")
    running = clicks.select(*key, "hour", "ts", *(F.sum(c).over(within).alias(c) for c in ("clicks", "spend")))
    reached = (running.join(earlier, [*key, "hour"]).join(budgets, key)
               .select(*key, "ts", "budget", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("clicks", "spend")))
               .where("spend >= budget").groupBy(*key).agg(F.min(F.struct("ts", "clicks", "spend")).alias("at")))

    totals = hours.groupBy(*key).agg(F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"))
    zero = F.lit(0).cast("long")
    return budgets.join(totals, key, "left").join(reached, key, "left").select(
        *key, "budget", F.coalesce("spend", zero).alias("spend"), F.col("at.ts").alias("exhausted_at"),
        *(F.coalesce(F.col(c) - F.col(f"at.{c}"), zero).alias(f"{c}_after") for c in ("clicks", "spend")))


def top_jobs_by_clicks(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k jobs with the most clicks (ties by job id); a top-k report, so the limit is the feature."""
    per_job = (_clicks(TableSet(spark, base).tracking())
               .where(F.col("job_id").isNotNull() & (F.col("job_id") != 0))
               .groupBy("job_id")
               .agg(F.count(F.lit(1)).alias("clicks"),
                    F.sum(F.coalesce(F.col("bid"), F.lit(0)).cast("long")).alias("spend")))
    top = per_job.orderBy(F.col("clicks").desc(), F.col("job_id").asc()).limit(k)
    order = Window.orderBy(F.col("clicks").desc(), F.col("job_id").asc())
    return top.select(F.row_number().over(order).alias("rank_no"), "job_id", "clicks", "spend")


def top_publishers_by_spend(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """For each day, the k publishers with the highest click spend."""
    daily = (_clicks(TableSet(spark, base).tracking()).where(F.col("publisher_id").isNotNull())
             .groupBy(utc_date("ts").alias("dates"), "publisher_id")
             .agg(F.sum(F.coalesce(F.col("bid"), F.lit(0)).cast("long")).alias("spend"),
                  F.count(F.lit(1)).alias("clicks")))
    order = Window.partitionBy("dates").orderBy(F.col("spend").desc(), F.col("clicks").desc(),
                                                F.col("publisher_id").asc())
    ranked = daily.withColumn("rank_no", F.row_number().over(order)).where(F.col("rank_no") <= k)
    return ranked.select("dates", "rank_no", "publisher_id", "spend", "clicks")


def orphan_job_events(spark: SparkSession, base: str) -> DataFrame:
    """Events whose job is missing from the job table, per unknown job."""
    t = TableSet(spark, base)
    events = one_per_event(t.tracking().where(F.col("job_id").isNotNull() & (F.col("job_id") != 0))
                           .select("create_time", "job_id", "ts"))
    per_job = events.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    known = t.job().select(F.col("id").alias("job_id"))
    return per_job.join(known, "job_id", "left_anti")


def hourly_event_volume(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows, distinct events and counted events per UTC hour (null time as its own row)."""
    rows = TableSet(spark, base).tracking().select(
        utc_hour_start("ts").alias("hour_start"), "create_time",
        F.col("custom_track").isin(list(COUNTED_ACTIONS)).alias("counted"))
    per_event = rows.groupBy("hour_start", "create_time").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.coalesce("counted", F.lit(False))).alias("counted"))
    agg = per_event.groupBy("hour_start").agg(
        F.sum("copies").alias("stored_rows"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("counted").alias("counted_events"),
    )
    return agg.select("hour_start", "stored_rows", "events", "counted_events",
                      (F.col("events") - F.col("counted_events")).alias("other_events"))


def job_funnel_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per job: clicks, conversions and applications, with conversion and qualification rates."""
    ev = counted_events(TableSet(spark, base).tracking())
    agg = (ev.groupBy(F.coalesce(F.col("job_id"), F.lit(0).cast("long")).alias("job_id"))
           .agg(_count("click").alias("clicks"), _count("conversion").alias("conversions"),
                _count("qualified").alias("qualified"), _count("unqualified").alias("disqualified")))
    applications = F.col("qualified") + F.col("disqualified")
    return agg.select(
        "job_id", "clicks", "conversions", "qualified", "disqualified",
        F.when(F.col("clicks") != 0, F.col("conversions") / F.col("clicks")).alias("conversion_rate"),
        F.when(applications != 0, F.col("qualified") / applications).alias("qualified_rate"),
    )


def duplicate_event_report(spark: SparkSession, base: str) -> DataFrame:
    """Events stored more than once, with their number of copies."""
    rows = TableSet(spark, base).tracking().select("create_time", "ts", "custom_track")
    per_event = rows.groupBy("create_time", "ts", "custom_track").agg(F.count(F.lit(1)).alias("copies"))
    return per_event.where(F.col("copies") > 1).select("create_time", "copies", "ts", "custom_track")


def unknown_action_report(spark: SparkSession, base: str) -> DataFrame:
    """Events per action name that is none of the known actions (null included)."""
    rows = TableSet(spark, base).tracking().select("custom_track", "create_time")
    unknown = rows.where(F.col("custom_track").isNull() | ~F.col("custom_track").isin(list(KNOWN_ACTIONS)))
    per_event = unknown.groupBy("custom_track", "create_time").agg(F.count(F.lit(1)).alias("copies"))
    return per_event.groupBy("custom_track").agg(
        F.count(F.lit(1)).alias("events"), F.sum("copies").alias("stored_rows"))


def publisher_bid_bounds_check(spark: SparkSession, base: str) -> DataFrame:
    """Per publisher, clicks whose bid is below its minimum or above its maximum bid."""
    t = TableSet(spark, base)
    per_bid = (_clicks(t.tracking()).where(F.col("bid").isNotNull() & F.col("publisher_id").isNotNull())
               .groupBy("publisher_id", "bid").agg(F.count(F.lit(1)).alias("n")))
    bounds = t.publisher().select(F.col("id").alias("publisher_id"), "min_bid", "max_bid")
    joined = per_bid.join(bounds, "publisher_id", "inner")
    agg = joined.groupBy("publisher_id").agg(
        F.sum("n").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("bid") < F.col("min_bid"), F.col("n"))), F.lit(0).cast("long")).alias("below"),
        F.coalesce(F.sum(F.when(F.col("bid") > F.col("max_bid"), F.col("n"))), F.lit(0).cast("long")).alias("above"),
    )
    return agg.where(F.col("below") + F.col("above") > 0)


def events_outside_campaign_dates(spark: SparkSession, base: str) -> DataFrame:
    """Per campaign, counted events recorded before its start or after its end date."""
    t = TableSet(spark, base)
    ev = counted_events(t.tracking()).groupBy("campaign_id", "ts").agg(F.count("*").alias("n"))
    flights = t.campaign().select(
        F.col("id").alias("campaign_id"),
        parse_export_datetime("start_date").alias("start_at"),
        parse_export_datetime("end_date").alias("end_at"))
    joined = ev.join(flights, "campaign_id", "inner")
    outside = (F.col("ts") < F.col("start_at")) | (F.col("ts") > F.col("end_at"))
    return joined.groupBy("campaign_id").agg(
        F.sum("n").alias("events"), F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outside"))


def event_campaign_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Per known job, counted events that carry a campaign other than the job's own."""
    t = TableSet(spark, base)
    per_pair = (counted_events(t.tracking()).where(F.col("job_id").isNotNull())
                .groupBy("job_id", "campaign_id").agg(F.count(F.lit(1)).alias("n")))
    jobs = t.job().select(F.col("id").alias("job_id"), F.col("campaign_id").alias("job_campaign"))
    joined = per_pair.join(jobs, "job_id", "inner")
    differs = F.coalesce(F.col("campaign_id") != F.col("job_campaign"), F.lit(False))
    return joined.groupBy("job_id").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0).cast("long")).alias("mismatched"))


def approx_distinct_visitors(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct visitors (uid) per publisher and day.

    Uses a DataSketches HLL sketch per group: exact while a group holds few
    visitors, about 0.8% relative error at lgConfigK 14 beyond that, 8 KB of
    state per group, and mergeable, so partial sketches combine across tasks.
    """
    rows = timed(TableSet(spark, base).tracking()).where(F.col("uid").isNotNull())
    agg = (rows.groupBy(F.coalesce(F.col("publisher_id"), F.lit(0).cast("long")).alias("publisher_id"),
                        utc_date("ts").alias("dates"))
           .agg(F.hll_sketch_agg(F.concat(F.lit("u"), "uid"), lg_config_k).alias("sketch")))
    return agg.select("publisher_id", "dates", F.hll_sketch_estimate("sketch").alias("visitors"))


def approx_click_bid_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of click bids per publisher."""
    clicks = _clicks(TableSet(spark, base).tracking()).where(F.col("bid").isNotNull())
    agg = (clicks.groupBy(F.coalesce(F.col("publisher_id"), F.lit(0).cast("long")).alias("publisher_id"))
           .agg(F.count(F.lit(1)).alias("clicks"),
                F.percentile_approx("bid", [0.5, 0.95], accuracy).alias("q")))
    return agg.select("publisher_id", "clicks", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p95"))


def publisher_hourly_ctr(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, conversions and conversions per click per publisher and UTC hour, for pacing."""
    ev = counted_events(TableSet(spark, base).tracking(), actions=["click", "conversion"])
    agg = (ev.groupBy(F.coalesce(F.col("publisher_id"), F.lit(0).cast("long")).alias("publisher_id"),
                      utc_date("ts").alias("dates"), utc_hour("ts").alias("hours"))
           .agg(_count("click").alias("clicks"), _count("conversion").alias("conversions")))
    return agg.select("publisher_id", "dates", "hours", "clicks", "conversions",
                      F.when(F.col("clicks") != 0, F.col("conversions") / F.col("clicks")).alias("conversion_rate"))


# DuckDB SQL stating what the exact reports return, over views named after the tables.
_UTC_DATE = "CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE)"
_EVENTS_SQL = """
SELECT DISTINCT create_time, ts, custom_track, bid, job_id, publisher_id, campaign_id, group_id
FROM tracking WHERE ts IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
"""

_DAILY_SQL = """
SELECT coalesce({key}, 0) AS {key}, {date} AS dates,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       CAST(coalesce(sum(coalesce(bid, 0)) FILTER (WHERE custom_track = 'click'), 0) AS BIGINT) AS spend,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
       count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified
FROM ({events}) ev GROUP BY 1, 2
"""

DAILY_PUBLISHER_PERFORMANCE_SQL = f"""
WITH d AS ({_DAILY_SQL.format(key="publisher_id", date=_UTC_DATE, events=_EVENTS_SQL)})
SELECT d.publisher_id, dates, p.publisher_name, clicks, spend,
       CASE WHEN clicks > 0 THEN CAST((200 * spend + clicks) // (2 * clicks) AS DOUBLE) / 100 END AS bid_set,
       conversions, qualified, disqualified
FROM d LEFT JOIN publisher p ON p.id = d.publisher_id
"""

CAMPAIGN_DAILY_PERFORMANCE_SQL = f"""
SELECT campaign_id, dates, clicks, spend, conversions, qualified, disqualified
FROM ({_DAILY_SQL.format(key="campaign_id", date=_UTC_DATE, events=_EVENTS_SQL)})
"""

COMPANY_DAILY_SPEND_SQL = f"""
SELECT j.company_id, {_UTC_DATE} AS dates, count(*) AS clicks, CAST(sum(coalesce(bid, 0)) AS BIGINT) AS spend
FROM ({_EVENTS_SQL}) ev LEFT JOIN job j ON j.id = ev.job_id AND ev.job_id <> 0
WHERE custom_track = 'click'
GROUP BY 1, 2
"""

CAMPAIGN_BUDGET_USAGE_SQL = f"""
WITH s AS (
  SELECT campaign_id, count(*) AS clicks, CAST(sum(coalesce(bid, 0)) AS BIGINT) AS spend
  FROM ({_EVENTS_SQL}) ev WHERE custom_track = 'click' GROUP BY 1
)
SELECT c.id AS campaign_id, c.budget_total, coalesce(s.clicks, 0) AS clicks, coalesce(s.spend, 0) AS spend,
       CASE WHEN c.budget_total <> 0 THEN CAST(coalesce(s.spend, 0) AS DOUBLE) / c.budget_total END AS budget_used
FROM campaign c LEFT JOIN s ON s.campaign_id = c.id
"""

TOP_JOBS_BY_CLICKS_SQL = f"""
WITH j AS (
  SELECT job_id, count(*) AS clicks, CAST(sum(coalesce(bid, 0)) AS BIGINT) AS spend
  FROM ({_EVENTS_SQL}) ev WHERE custom_track = 'click' AND job_id IS NOT NULL AND job_id <> 0 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, job_id) AS INTEGER) AS rank_no, job_id, clicks, spend
FROM j ORDER BY clicks DESC, job_id LIMIT 10
"""

TOP_PUBLISHERS_BY_SPEND_SQL = f"""
WITH d AS (
  SELECT {_UTC_DATE} AS dates, publisher_id, CAST(sum(coalesce(bid, 0)) AS BIGINT) AS spend, count(*) AS clicks
  FROM ({_EVENTS_SQL}) ev WHERE custom_track = 'click' AND publisher_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dates ORDER BY spend DESC, clicks DESC, publisher_id) AS INTEGER) AS rank_no
  FROM d
)
SELECT dates, rank_no, publisher_id, spend, clicks FROM r WHERE rank_no <= 3
"""

ORPHAN_JOB_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT create_time, job_id, ts FROM tracking WHERE job_id IS NOT NULL AND job_id <> 0)
SELECT job_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM ev WHERE job_id NOT IN (SELECT id FROM job)
GROUP BY job_id
"""

HOURLY_EVENT_VOLUME_SQL = """
WITH r AS (
  SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, create_time,
         coalesce(custom_track IN ('click', 'conversion', 'qualified', 'unqualified'), false) AS counted
  FROM tracking
)
SELECT hour_start, count(*) AS stored_rows, count(DISTINCT create_time) AS events,
       count(DISTINCT create_time) FILTER (WHERE counted) AS counted_events,
       count(DISTINCT create_time) - count(DISTINCT create_time) FILTER (WHERE counted) AS other_events
FROM r GROUP BY hour_start
"""

JOB_FUNNEL_RATES_SQL = f"""
WITH j AS (
  SELECT coalesce(job_id, 0) AS job_id,
         count(*) FILTER (WHERE custom_track = 'click') AS clicks,
         count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
         count(*) FILTER (WHERE custom_track = 'qualified') AS qualified,
         count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified
  FROM ({_EVENTS_SQL}) ev GROUP BY 1
)
SELECT job_id, clicks, conversions, qualified, disqualified,
       CASE WHEN clicks <> 0 THEN conversions / clicks END AS conversion_rate,
       CASE WHEN qualified + disqualified <> 0 THEN qualified / (qualified + disqualified) END AS qualified_rate
FROM j
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT create_time, count(*) AS copies, any_value(ts) AS ts, any_value(custom_track) AS custom_track
FROM tracking GROUP BY create_time HAVING count(*) > 1
"""

UNKNOWN_ACTION_REPORT_SQL = """
SELECT custom_track, count(DISTINCT create_time) AS events, count(*) AS stored_rows
FROM tracking
WHERE custom_track IS NULL OR custom_track NOT IN ('click', 'conversion', 'qualified', 'unqualified', 'alive')
GROUP BY custom_track
"""

PUBLISHER_BID_BOUNDS_CHECK_SQL = f"""
WITH c AS (
  SELECT ev.publisher_id, count(*) AS checked,
         count(*) FILTER (WHERE ev.bid < p.min_bid) AS below,
         count(*) FILTER (WHERE ev.bid > p.max_bid) AS above
  FROM ({_EVENTS_SQL}) ev JOIN publisher p ON p.id = ev.publisher_id
  WHERE custom_track = 'click' AND bid IS NOT NULL GROUP BY 1
)
SELECT publisher_id, checked, below, above FROM c WHERE below + above > 0
"""

_EXPORT_TS = """CASE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
    THEN try_strptime({c}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
  WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}')
    THEN try_strptime({c}, '%m/%d/%Y %H:%M')
END"""

EVENTS_OUTSIDE_CAMPAIGN_DATES_SQL = f"""
WITH c AS (
  SELECT id, CAST({_EXPORT_TS.format(c="start_date")} AS TIMESTAMP) AS start_at,
         CAST({_EXPORT_TS.format(c="end_date")} AS TIMESTAMP) AS end_at
  FROM campaign
)
SELECT c.id AS campaign_id, count(*) AS events,
       count(*) FILTER (WHERE CAST(timezone('UTC', ev.ts) AS TIMESTAMP) < c.start_at
                           OR CAST(timezone('UTC', ev.ts) AS TIMESTAMP) > c.end_at) AS outside
FROM ({_EVENTS_SQL}) ev JOIN c ON c.id = ev.campaign_id
GROUP BY 1
"""

EVENT_CAMPAIGN_MISMATCH_SQL = f"""
SELECT ev.job_id, count(*) AS events,
       count(*) FILTER (WHERE ev.campaign_id IS NOT NULL AND j.campaign_id IS NOT NULL
                          AND ev.campaign_id <> j.campaign_id) AS mismatched
FROM ({_EVENTS_SQL}) ev JOIN job j ON j.id = ev.job_id
GROUP BY 1
"""

PUBLISHER_HOURLY_CTR_SQL = f"""
WITH h AS (
  SELECT coalesce(publisher_id, 0) AS publisher_id, {_UTC_DATE} AS dates,
         CAST(floor(epoch(ts) / 3600) % 24 AS INTEGER) AS hours,
         count(*) FILTER (WHERE custom_track = 'click') AS clicks,
         count(*) FILTER (WHERE custom_track = 'conversion') AS conversions
  FROM ({_EVENTS_SQL}) ev WHERE custom_track IN ('click', 'conversion') GROUP BY 1, 2, 3
)
SELECT publisher_id, dates, hours, clicks, conversions,
       CASE WHEN clicks <> 0 THEN conversions / clicks END AS conversion_rate
FROM h
"""

BUDGET_EXHAUSTION_SQL = """
WITH b AS (
  SELECT 'campaign' AS level, id, budget_total AS budget FROM campaign WHERE budget_total > 0
  UNION ALL SELECT 'group', id, budget_group FROM job_group WHERE budget_group > 0
),
e AS (
  SELECT DISTINCT create_time, ts, coalesce(bid, 0) AS bid, campaign_id, group_id
  FROM tracking WHERE ts IS NOT NULL AND custom_track = 'click'
),
c AS (SELECT 'campaign' AS level, campaign_id AS id, ts, bid FROM e UNION ALL SELECT 'group', group_id, ts, bid FROM e),
r AS (SELECT *, sum(bid) OVER (PARTITION BY level, id ORDER BY ts) AS spent FROM c),
x AS (SELECT b.*, (SELECT min(ts) FROM r WHERE r.level = b.level AND r.id = b.id AND spent >= budget) AS exhausted_at FROM b)
SELECT x.level, x.id, budget, CAST(coalesce(sum(bid), 0) AS BIGINT) AS spend, exhausted_at,
       count(*) FILTER (WHERE ts > exhausted_at) AS clicks_after,
       CAST(coalesce(sum(bid) FILTER (WHERE ts > exhausted_at), 0) AS BIGINT) AS spend_after
FROM x LEFT JOIN c ON c.level = x.level AND c.id = x.id
GROUP BY x.level, x.id, budget, exhausted_at
"""
