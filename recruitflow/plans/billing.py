"""What companies pay for the clicks on their jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recruitflow.functions.timeparts import utc_date
from recruitflow.operators.events import counted_events, zero_if_null
from recruitflow.operators.fact import with_company
from recruitflow.session import work_dir
from recruitflow.sources.tables import TableSet, store

#: A visitor's click on a job is free within this many seconds of the last one paid for.
FREE_SECONDS = 86400


def next_payable(clicks: DataFrame, free_seconds: int = FREE_SECONDS, slot_seconds: int = 3600) -> DataFrame:
    """For each click the one to pay for next, had it been paid for itself: the first that is `free_seconds` or more later.

    `clicks` has uid, job_id and click, a struct that starts with ts and create_time. A click stands at its own
    time, and once more, as `after`, where its free time ends. There it looks for a click in the same slot, else in
    the next slot that has one, so a visitor's whole history is never sorted in one task.
    """
    time = F.unix_micros("click.ts")
    ends = F.struct((time + free_seconds * 1_000_000).alias("at"), F.col("click.create_time").alias("after"), F.lit(None).alias("click"))
    stands = F.struct(time.alias("at"), F.lit(None).alias("after"), "click")
    both = clicks.select("uid", "job_id", F.inline(F.array(stands, ends)))
    both = both.withColumn("slot", F.floor(F.col("at") / (slot_seconds * 1_000_000)))

    keys = ["uid", "job_id", "slot"]
    near = both.withColumn("near", F.min("click").over(Window.partitionBy(*keys).orderBy(F.desc("at")))).where("after IS NOT NULL")
    later = Window.partitionBy("uid", "job_id").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    far = both.groupBy(*keys).agg(F.min("click").alias("click")).select(*keys, F.min("click").over(later).alias("far"))
    return near.join(far, keys).select("after", F.coalesce("near", "far").alias("click")).where("click IS NOT NULL")


def paid_clicks(clicks: DataFrame, free_seconds: int = FREE_SECONDS) -> DataFrame:
    """The clicks to pay for: of a visitor's clicks on a job the first, then each that is `free_seconds` or more after the last one paid.

    Steps double in length each round: the first round finds each second payment, the next the third and fourth.
    So even years of daily clicks take about ten rounds, and only histories that long take part in the last ones.
    Most histories end within the free time of their first click, and take part in none.
    """
    spark = clicks.sparkSession
    folder = work_dir(spark, "payments")
    histories = store(clicks.groupBy("uid", "job_id").agg(F.min("click").alias("click"), F.max("click.ts").alias("last")), f"{folder}/histories")
    paid = histories.select("click")
    longer = histories.where(F.unix_micros("last") - F.unix_micros("click.ts") >= free_seconds * 1_000_000)
    steps = store(next_payable(clicks.join(longer, ["uid", "job_id"], "left_semi"), free_seconds), f"{folder}/steps")
    rounds = 0
    while not steps.isEmpty():
        rounds += 1
        found = paid.select(F.col("click.create_time").alias("after")).join(steps, "after").select("click")
        paid = paid.union(store(found, f"{folder}/paid-{rounds}"))
        onward = steps.select(F.col("after").alias("start"), F.col("click.create_time").alias("after")).join(steps, "after")
        steps = store(onward.select(F.col("start").alias("after"), "click"), f"{folder}/steps-{rounds}")
    return paid.select("click.*")


def invoices(tracking: DataFrame, job: DataFrame, company: DataFrame) -> DataFrame:
    """What each company owes for each month and campaign; clicks on unknown jobs stand under a null company.

    Clicks without a visitor or a job cannot be told to be repeats, so all of them are paid for.
    """
    spark = tracking.sparkSession
    columns = ["create_time", "ts", "uid", "job_id", "campaign_id", "bid"]
    clicks = store(counted_events(tracking, ["click"], columns=columns), work_dir(spark, "clicks"))
    known = F.coalesce((F.col("uid") != "") & (F.col("job_id") != 0), F.lit(False))
    click = F.struct("ts", "create_time", "job_id", "campaign_id", "bid").alias("click")
    fields = ["ts", "job_id", "campaign_id", "bid"]
    paid = paid_clicks(clicks.where(known).select("uid", "job_id", click)).select(*fields).union(clicks.where(~known).select(*fields))

    month = F.trunc(utc_date("ts"), "month").alias("month")
    lines = clicks.select("job_id", month, zero_if_null("campaign_id"), F.lit(1).alias("clicks"), F.lit(0).alias("paid"), F.lit(0).alias("amount")).union(
        paid.select("job_id", month, zero_if_null("campaign_id"), F.lit(0), F.lit(1), F.coalesce("bid", F.lit(0))))
    sums = [F.sum(c).alias(c) for c in ("clicks", "paid", "amount")]
    # Added up per job first, so that only totals meet the job table.
    per_job = lines.groupBy("job_id", "month", "campaign_id").agg(*sums)
    owed = with_company(per_job, job).groupBy("company_id", "month", "campaign_id").agg(*sums)
    names = company.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"), "billing_id")
    return owed.join(names, "company_id", "left").select(
        "company_id", "month", "campaign_id", "company_name", "billing_id", "clicks", (F.col("clicks") - F.col("paid")).alias("repeat_clicks"), "amount")


def company_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Monthly invoices of all companies, charging a visitor's repeated clicks on one job only once a day."""
    t = TableSet(spark, base)
    return invoices(t.tracking(), t.job(), t.company())


# DuckDB SQL stating what the invoices hold, over views named after the tables.
COMPANY_INVOICES_SQL = """
WITH RECURSIVE c AS (
  SELECT DISTINCT create_time, ts, epoch_us(ts) AS us, uid, job_id, coalesce(campaign_id, 0) AS campaign_id, coalesce(bid, 0) AS bid
  FROM tracking WHERE ts IS NOT NULL AND custom_track = 'click'
),
k AS (SELECT *, row_number() OVER (PARTITION BY uid, job_id ORDER BY ts, create_time) AS n FROM c WHERE uid <> '' AND job_id <> 0),
walk AS (
  SELECT create_time, uid, job_id, n, us AS last_paid, false AS repeated FROM k WHERE n = 1
  UNION ALL
  SELECT k.create_time, k.uid, k.job_id, k.n, CASE WHEN us - last_paid < 86400000000 THEN last_paid ELSE us END, us - last_paid < 86400000000
  FROM walk JOIN k ON k.uid = walk.uid AND k.job_id = walk.job_id AND k.n = walk.n + 1
)
SELECT job.company_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(us / 86400000000) AS INTEGER)) AS DATE) AS month,
       c.campaign_id, company.name AS company_name, company.billing_id, count(*) AS clicks,
       count(*) FILTER (repeated) AS repeat_clicks, CAST(coalesce(sum(bid) FILTER (repeated IS NOT TRUE), 0) AS BIGINT) AS amount
FROM c LEFT JOIN walk USING (create_time) LEFT JOIN job ON job.id = c.job_id LEFT JOIN company ON company.id = job.company_id
GROUP BY ALL
"""
