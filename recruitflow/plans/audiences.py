"""How many visitors jobs, campaigns, companies and publishers reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.functions.timeparts import utc_date
from recruitflow.operators.events import counted_events, timed, zero_if_null
from recruitflow.operators.fact import with_company
from recruitflow.session import setting, work_dir
from recruitflow.sources.tables import TableSet, store

#: Size of the visitor sketches: 2^14 registers, for an error of about 0.8 %.
SKETCH_SIZE = 14

#: Shuffled counts that one task of the drill-down report takes: it makes a row for each level of every count.
COUNTS_PER_TASK = "4m"


def drilldown_report(spark: SparkSession, base: str) -> DataFrame:
    """One table to drill down from the total to company, campaign and job, per day and for all days.

    Events are first counted per day, job, campaign and visitor; all levels are then added up
    in one pass over these counts, with exact distinct visitors at each.
    """
    t = TableSet(spark, base)
    events = counted_events(t.tracking(), columns=["create_time", "ts", "custom_track", "bid", "job_id", "campaign_id", "uid"])
    action = lambda name: F.count_if(F.col("custom_track") == name)
    bids = F.sum(F.when(F.col("custom_track") == "click", F.coalesce("bid", F.lit(0)).cast("long")).otherwise(0))
    visitor = F.nullif("uid", F.lit("")).alias("uid")
    counts = (events.groupBy(utc_date("ts").alias("dates"), zero_if_null("campaign_id"), zero_if_null("job_id"), visitor)
              .agg(action("click").alias("clicks"), bids.alias("spend"), action("conversion").alias("conversions"),
                   action("qualified").alias("qualified"), action("unqualified").alias("disqualified")))
    ids = ["company_id", "campaign_id", "job_id"]
    levels = [[*some, *ids[:n]] for n in range(4) for some in (["dates"], [])]
    used = sum(1 - F.grouping(i) for i in ids)
    sums = ["clicks", "spend", "conversions", "qualified", "disqualified"]
    # Visitors' counts are kept together, as most of their rows then merge before the next shuffle.
    report = (with_company(counts, t.job()).hint("rebalance", "uid").groupingSets(levels, "dates", *ids)
              .agg(F.element_at(F.array(*map(F.lit, ("total", "company", "campaign", "job"))), (used + 1).cast("int")).alias("level"),
                   *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums), F.count_distinct("uid").alias("visitors")))
    # Without events the total for all days would still have its row.
    report = report.where("clicks + conversions + qualified + disqualified > 0")
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", COUNTS_PER_TASK):
        return store(report.select("level", "dates", *ids, *sums, "visitors"), work_dir(spark, "drilldown"))


def reach_summaries(tracking: DataFrame) -> DataFrame:
    """A mergeable sketch of the visitors of each publisher and day; 8 KB at most, however many they are."""
    rows = timed(tracking).where("uid <> ''").select(zero_if_null("publisher_id"), utc_date("ts").alias("dates"), "uid")
    return rows.groupBy("publisher_id", "dates").agg(F.hll_sketch_agg("uid", F.lit(SKETCH_SIZE)).alias("visitors"))


def reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Distinct visitors of each publisher in the last `days` days, for every day up to the latest one.

    `summaries` may hold several sketches of a publisher's day, as later loads added them.
    """
    latest = summaries.agg(F.max("dates").alias("latest"))
    served = F.explode(F.sequence("dates", F.least(F.date_add("dates", days - 1), F.col("latest")))).alias("dates")
    windows = summaries.crossJoin(F.broadcast(latest)).select("publisher_id", served, "visitors")  # with one row
    merged = windows.groupBy("publisher_id", "dates").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.select("publisher_id", "dates", F.hll_sketch_estimate("visitors").alias("visitors"))


def publisher_reach(spark: SparkSession, base: str) -> DataFrame:
    """Store each publisher's daily visitor sketches, and answer the last seven days of every day from them alone."""
    return reach(store(reach_summaries(TableSet(spark, base).tracking()), work_dir(spark, "reach")))


# DuckDB SQL stating what the report returns, over views named after the tables.
DRILLDOWN_REPORT_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (create_time) custom_track, coalesce(bid, 0) AS bid, coalesce(job_id, 0) AS job_id,
         coalesce(campaign_id, 0) AS campaign_id, nullif(uid, '') AS uid,
         CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE) AS dates
  FROM tracking WHERE ts IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
),
e AS (SELECT ev.*, company_id FROM ev LEFT JOIN job ON job.id = ev.job_id),
levels AS (
  SELECT 'total' AS level, dates, NULL::BIGINT AS company, NULL::BIGINT AS campaign, NULL::BIGINT AS job, * FROM e
  UNION ALL SELECT 'company', dates, company_id, NULL, NULL, * FROM e
  UNION ALL SELECT 'campaign', dates, company_id, campaign_id, NULL, * FROM e
  UNION ALL SELECT 'job', dates, company_id, campaign_id, job_id, * FROM e
),
days AS (SELECT dates AS day, * FROM levels UNION ALL SELECT NULL, * FROM levels)
SELECT level, day AS dates, company AS company_id, campaign AS campaign_id, job AS job_id,
       count(*) FILTER (custom_track = 'click') AS clicks,
       CAST(coalesce(sum(bid) FILTER (custom_track = 'click'), 0) AS BIGINT) AS spend,
       count(*) FILTER (custom_track = 'conversion') AS conversions,
       count(*) FILTER (custom_track = 'qualified') AS qualified,
       count(*) FILTER (custom_track = 'unqualified') AS disqualified,
       count(DISTINCT uid) AS visitors
FROM days GROUP BY level, day, company, campaign, job
"""
