"""The hourly fact and its building blocks, computed from the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.functions.numbers import ratio_half_up
from recruitflow.operators import events as E
from recruitflow.operators import fact as FT
from recruitflow.operators import metrics as M
from recruitflow.schemas import FACT_METRICS
from recruitflow.session import work_dir
from recruitflow.sources.fact_table import FactTable
from recruitflow.sources.tables import TableSet, store


def hourly_fact(spark: SparkSession, base: str, dedup: bool = True) -> DataFrame:
    """Rolls up all tracking events into the hourly fact, with each job's current company.

    One row per (job, date, hour, publisher, campaign, group) with a click,
    conversion, qualified or unqualified event; every row carries the latest
    event time of the table as its load stamp. Pass `dedup=False` when the event
    table already holds one row per create_time, to skip the dedup shuffle.
    """
    t = TableSet(spark, base)
    return FT.build_hourly_fact(t.tracking(), t.job(), dedup=dedup)


def load_hourly_fact(spark: SparkSession, base: str) -> DataFrame:
    """Appends the hourly fact of all events to a new warehouse table; returns the stored rows."""
    fact = FactTable(spark, f"{work_dir(spark, 'hourly-fact')}/fact")
    fact.append(hourly_fact(spark, base))
    return fact.read()


def with_names(totals: DataFrame, tables: TableSet) -> DataFrame:
    """Fact totals with the names behind their ids; null where an id is unknown."""
    names = [("job_title", "job_id", tables.job(), "title"), ("publisher_name", "publisher_id", tables.publisher(), "publisher_name"),
             ("company_name", "company_id", tables.company(), "name"), ("campaign_name", "campaign_id", tables.campaign(), "campaign_name"),
             ("group_name", "group_id", tables.job_group(), "name")]
    named = totals
    for name, key, table, column in names:
        named = named.join(table.select(F.col("id").alias(key), F.col(column).alias(name)), key, "left")
    ids = ["job_id", "dates", "hours", "publisher_id", "company_id", "campaign_id", "group_id"]
    return named.select(*ids, *(n[0] for n in names), *FACT_METRICS)


def reporting_table(spark: SparkSession, base: str) -> DataFrame:
    """Writes the wide table for reporting tools, the fact's hourly totals with names, and returns it as stored."""
    t = TableSet(spark, base)
    return store(with_names(M.merged_totals(t.fact_partials()), t), f"{work_dir(spark, 'reporting')}/reporting_table")


def hourly_funnel_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The six hourly metrics per grain, without company, label or stamp."""
    return M.hourly_funnel_metrics(TableSet(spark, base).tracking())


def click_bid_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, average click bid and spend per hourly grain."""
    return M.click_bid_metrics(TableSet(spark, base).tracking())


def action_counts(spark: SparkSession, base: str) -> DataFrame:
    """Conversion, qualified and unqualified counts per action and hourly grain."""
    return M.action_counts(TableSet(spark, base).tracking())


def funnel_metrics_by_join(spark: SparkSession, base: str) -> DataFrame:
    """The funnel combined from four per-action tables by full outer joins."""
    return M.funnel_metrics_by_join(TableSet(spark, base).tracking())


def grain_events(spark: SparkSession, base: str) -> DataFrame:
    """Every stored counted row narrowed to the hourly grain and bid."""
    return E.grain_events(TableSet(spark, base).tracking())


def events_of_type(spark: SparkSession, base: str, actions=("click", "conversion")) -> DataFrame:
    """Stored rows of the chosen actions, matched exactly, repeats kept."""
    tracking = TableSet(spark, base).tracking()
    return E.of_actions(tracking, actions).select(
        "create_time", "ts", "custom_track", "bid", "job_id", "publisher_id", "campaign_id", "group_id")


def fact_totals(spark: SparkSession, base: str) -> DataFrame:
    """Merges the warehouse fact's appended partials into one total row per grain."""
    return M.merged_totals(TableSet(spark, base).fact_partials())


def daily_fact_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Rolls the stored hourly fact up to one row per job and day."""
    fact = M.exact_once(TableSet(spark, base).fact_partials())
    agg = fact.groupBy("job_id", "dates").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("spend_hour").alias("spend_hour"),
        F.sum("conversion").alias("conversion"),
        F.sum("qualified_application").alias("qualified_application"),
        F.sum("disqualified_application").alias("disqualified_application"),
        F.count_distinct("hours").alias("hours_active"),
    )
    return agg.select("job_id", "dates", "clicks", "spend_hour",
                      ratio_half_up("spend_hour", "clicks").alias("bid_set"),
                      "conversion", "qualified_application", "disqualified_application", "hours_active")


def load_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per load held in the warehouse fact, to audit refresh cycles.

    Per load stamp and label: stored rows, distinct rows (a retried append
    repeats rows exactly), the span of event dates, and its clicks and spend.
    """
    fact = TableSet(spark, base).fact_partials()
    per_row = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy("lastest_update_time", "sources").agg(
        F.sum("copies").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("dates").alias("first_date"),
        F.max("dates").alias("last_date"),
        F.coalesce(F.sum("clicks"), F.lit(0).cast("long")).alias("clicks"),
        F.coalesce(F.sum("spend_hour"), F.lit(0).cast("long")).alias("spend"),
    )


def load_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per load held in the warehouse fact: how far behind the load its hours were.

    For each load stamp: distinct rows, the oldest and newest hour loaded, the
    lag in seconds from the newest and the oldest hour's start to the stamp,
    and the rows whose hour began more than a day before the stamp (late data
    a polling cursor would only pick up by luck).
    """
    fact = TableSet(spark, base).fact_partials()
    rows = fact.select(
        "lastest_update_time",
        F.timestamp_seconds(F.unix_date("dates").cast("long") * 86400 + F.col("hours") * 3600).alias("hour_start"),
        *[c for c in fact.columns if c not in ("lastest_update_time",)],
    ).dropDuplicates()
    lag = F.unix_seconds("lastest_update_time") - F.unix_seconds("hour_start")
    return rows.groupBy("lastest_update_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("hour_start").alias("oldest_hour"),
        F.max("hour_start").alias("newest_hour"),
        F.min(lag).alias("min_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
        F.count_if(lag > 86400).alias("day_late_rows"),
    )


# DuckDB SQL stating what the rollups return, over views named after the tables.
# Dates and hours come from epoch seconds so they are UTC whatever the zone setting;
# half-up rounding of spend / clicks is done on integers.
_COUNTED_EVENTS_SQL = """
SELECT DISTINCT create_time, custom_track,
       coalesce(job_id, 0) AS job_id,
       CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE) AS dates,
       CAST(floor(epoch(ts) / 3600) % 24 AS INTEGER) AS hours,
       coalesce(publisher_id, 0) AS publisher_id,
       coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id,
       coalesce(bid, 0) AS bid
FROM tracking
WHERE ts IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
"""

HOURLY_FUNNEL_METRICS_SQL = f"""
WITH ev AS ({_COUNTED_EVENTS_SQL}),
m AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         nullif(count(*) FILTER (WHERE custom_track = 'unqualified'), 0) AS disqualified_application,
         nullif(count(*) FILTER (WHERE custom_track = 'qualified'), 0) AS qualified_application,
         nullif(count(*) FILTER (WHERE custom_track = 'conversion'), 0) AS conversion,
         nullif(count(*) FILTER (WHERE custom_track = 'click'), 0) AS clicks,
         CAST(sum(bid) FILTER (WHERE custom_track = 'click') AS BIGINT) AS spend_hour
  FROM ev GROUP BY ALL
)
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       disqualified_application, qualified_application, conversion, clicks,
       CAST((200 * spend_hour + clicks) // (2 * clicks) AS DOUBLE) / 100 AS bid_set,
       spend_hour
FROM m
"""

HOURLY_FACT_SQL = f"""
WITH f AS ({HOURLY_FUNNEL_METRICS_SQL})
SELECT f.job_id, f.dates, f.hours, f.publisher_id, job.company_id, f.campaign_id, f.group_id,
       disqualified_application, qualified_application, conversion, clicks, bid_set, spend_hour,
       'Cassandra' AS sources,
       (SELECT max(ts) FROM tracking) AS lastest_update_time
FROM f LEFT JOIN job ON job.id = f.job_id
"""

CLICK_BID_METRICS_SQL = f"""
WITH ev AS ({_COUNTED_EVENTS_SQL}),
m AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         CAST(sum(bid) AS BIGINT) AS spend_hour, count(*) AS clicks
  FROM ev WHERE custom_track = 'click' GROUP BY ALL
)
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
       CAST((200 * spend_hour + clicks) // (2 * clicks) AS DOUBLE) / 100 AS bid_set, spend_hour, clicks
FROM m
"""

ACTION_COUNTS_SQL = f"""
WITH ev AS ({_COUNTED_EVENTS_SQL})
SELECT custom_track, job_id, dates, hours, publisher_id, campaign_id, group_id, count(*) AS events
FROM ev WHERE custom_track IN ('conversion', 'qualified', 'unqualified')
GROUP BY ALL
"""

FUNNEL_METRICS_BY_JOIN_SQL = f"""
SELECT job_id, dates, hours, publisher_id, campaign_id, group_id, clicks, bid_set, spend_hour,
       conversion, qualified_application, disqualified_application
FROM ({HOURLY_FUNNEL_METRICS_SQL})
"""

GRAIN_EVENTS_SQL = """
SELECT create_time, custom_track, coalesce(job_id, 0) AS job_id,
       CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE) AS dates,
       CAST(floor(epoch(ts) / 3600) % 24 AS INTEGER) AS hours,
       coalesce(publisher_id, 0) AS publisher_id, coalesce(campaign_id, 0) AS campaign_id,
       coalesce(group_id, 0) AS group_id, coalesce(bid, 0) AS bid
FROM tracking
WHERE ts IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
"""

EVENTS_OF_TYPE_SQL = """
SELECT create_time, ts, custom_track, bid, job_id, publisher_id, campaign_id, group_id
FROM tracking WHERE custom_track IN ('click', 'conversion')
"""

FACT_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM fact_partials),
g AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         arg_max(company_id, lastest_update_time) AS company_id,
         CAST(sum(disqualified_application) AS BIGINT) AS disqualified_application,
         CAST(sum(qualified_application) AS BIGINT) AS qualified_application,
         CAST(sum(conversion) AS BIGINT) AS conversion,
         CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(spend_hour) AS BIGINT) AS spend_hour,
         CASE WHEN bool_or(sources = 'Cassandra') THEN 'Cassandra' ELSE min(sources) END AS sources,
         max(lastest_update_time) AS lastest_update_time
  FROM p GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id
)
SELECT job_id, dates, hours, publisher_id, company_id, campaign_id, group_id,
       disqualified_application, qualified_application, conversion, clicks,
       CASE WHEN clicks <> 0 THEN CAST((200 * spend_hour + clicks) // (2 * clicks) AS DOUBLE) / 100 END AS bid_set,
       spend_hour, sources, lastest_update_time
FROM g
"""

DAILY_FACT_ROLLUP_SQL = """
WITH p AS (SELECT DISTINCT * FROM fact_partials),
g AS (
  SELECT job_id, dates,
         CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend_hour) AS BIGINT) AS spend_hour,
         CAST(sum(conversion) AS BIGINT) AS conversion,
         CAST(sum(qualified_application) AS BIGINT) AS qualified_application,
         CAST(sum(disqualified_application) AS BIGINT) AS disqualified_application,
         count(DISTINCT hours) AS hours_active
  FROM p GROUP BY job_id, dates
)
SELECT job_id, dates, clicks, spend_hour,
       CASE WHEN clicks <> 0 THEN CAST((200 * spend_hour + clicks) // (2 * clicks) AS DOUBLE) / 100 END AS bid_set,
       conversion, qualified_application, disqualified_application, hours_active
FROM g
"""

LOAD_HISTORY_SQL = """
WITH r AS (SELECT *, count(*) AS copies FROM fact_partials GROUP BY ALL)
SELECT lastest_update_time, sources, CAST(sum(copies) AS BIGINT) AS stored_rows, count(*) AS distinct_rows,
       min(dates) AS first_date, max(dates) AS last_date,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, CAST(coalesce(sum(spend_hour), 0) AS BIGINT) AS spend
FROM r GROUP BY lastest_update_time, sources
"""

LOAD_FRESHNESS_SQL = """
WITH r AS (
  SELECT DISTINCT *, to_timestamp(CAST(epoch(CAST(dates AS TIMESTAMP)) AS BIGINT) + hours * 3600) AS hour_start
  FROM fact_partials
), l AS (
  SELECT *, CAST(floor(epoch(lastest_update_time)) AS BIGINT) - CAST(epoch(hour_start) AS BIGINT) AS lag FROM r
)
SELECT lastest_update_time, count(*) AS rows, min(hour_start) AS oldest_hour, max(hour_start) AS newest_hour,
       min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 86400) AS day_late_rows
FROM l GROUP BY lastest_update_time
"""

REPORTING_TABLE_SQL = """
WITH f AS (
  SELECT job_id, dates, hours, publisher_id, campaign_id, group_id,
         (list(company_id ORDER BY lastest_update_time DESC, company_id DESC NULLS LAST))[1] AS company_id,
         CAST(sum(disqualified_application) AS BIGINT) AS disqualified_application,
         CAST(sum(qualified_application) AS BIGINT) AS qualified_application, CAST(sum(conversion) AS BIGINT) AS conversion,
         CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(spend_hour) AS BIGINT) AS spend_hour
  FROM (SELECT DISTINCT * FROM fact_partials)
  GROUP BY job_id, dates, hours, publisher_id, campaign_id, group_id
)
SELECT f.job_id, dates, hours, f.publisher_id, f.company_id, f.campaign_id, f.group_id,
       job.title AS job_title, publisher_name, company.name AS company_name, campaign_name, job_group.name AS group_name,
       disqualified_application, qualified_application, conversion, clicks,
       CASE WHEN clicks <> 0 THEN CAST((200 * spend_hour + clicks) // (2 * clicks) AS DOUBLE) / 100 END AS bid_set, spend_hour
FROM f LEFT JOIN job ON job.id = f.job_id LEFT JOIN publisher ON publisher.id = f.publisher_id
LEFT JOIN company ON company.id = f.company_id LEFT JOIN campaign ON campaign.id = f.campaign_id
LEFT JOIN job_group ON job_group.id = f.group_id
"""
