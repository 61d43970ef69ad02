"""What visitors do: their visits, and the clicks that conversions came from.

A visitor can be a crawler that makes a large part of all events. So no step sorts
a visitor's whole history in one task: events are handled per time slot, and only one
summary row per slot is put in order over the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recruitflow.operators.events import counted_events, one_per_event, timed
from recruitflow.sources.tables import TableSet

#: The longest pause within a visit, in seconds.
LONGEST_PAUSE = 1800


def time_slot(ts: str, seconds: int) -> Column:
    """The number of the slot of this length that a timestamp falls in."""
    return F.floor(F.unix_seconds(ts) / seconds)


def sessions(tracking: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """Each visitor's visits: events with no more than `pause` seconds between one and the next.

    Events in one slot as long as the pause always belong together, so a visit is a run of slots.
    Events without a time or a visitor id are left out.
    """
    events = one_per_event(timed(tracking).where("uid <> ''").select(
        "create_time", "uid", "ts", "job_id", "custom_track", "dl", "rl", "utm_source"))
    first = F.struct("ts", "create_time", "dl", "rl", "utm_source")
    # Jobs stay apart until the visits are known, so that none has to be held as a set.
    parts = events.groupBy("uid", time_slot("ts", pause).alias("slot"), "job_id").agg(
        F.min(first).alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("custom_track") == "click").alias("clicks"),
        F.count_if(F.col("custom_track") == "conversion").alias("conversions"))

    slots = parts.groupBy("uid", "slot").agg(F.min("first.ts").alias("from"), F.max("last").alias("to"))
    in_order = Window.partitionBy("uid").orderBy("slot")
    since = F.unix_micros("from") - F.unix_micros(F.lag("to").over(in_order))
    starts = slots.withColumn("start", F.when(since.isNull() | (since > pause * 1_000_000), F.col("from")))
    visits = starts.select("uid", "slot", F.last("start", ignorenulls=True).over(in_order).alias("session_start"))

    per_job = parts.join(visits, ["uid", "slot"]).groupBy("uid", "session_start", "job_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in ("events", "clicks", "conversions")))
    return per_job.groupBy("uid", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"), F.count_if(F.col("job_id") != 0).alias("jobs"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"), F.min("first").alias("first"),
    ).select("uid", "session_start", "session_end", "events", "jobs", "clicks", "conversions",
             F.col("first.dl").alias("entry_page"), F.col("first.rl").alias("referrer"), F.col("first.utm_source").alias("utm_source"))


def attributed_conversions(tracking: DataFrame, slot_seconds: int = 3600) -> DataFrame:
    """Every conversion with the visitor's last click on the same job up to then, if there is one.

    A click in the conversion's own slot is looked up there; an older one is the last of the earlier slots.
    """
    source = ["publisher_id", "utm_source", "utm_medium", "utm_campaign"]
    events = counted_events(tracking, ["click", "conversion"], columns=["create_time", "ts", "custom_track", "uid", "job_id", *source])
    known = F.coalesce((F.col("uid") != "") & (F.col("job_id") != 0), F.lit(False))
    is_click = F.col("custom_track") == "click"
    events = events.where(known | ~is_click).select(
        "*", time_slot("ts", slot_seconds).alias("slot"), F.when(is_click, F.struct("ts", "create_time", *source)).alias("click"))

    keys = ["uid", "job_id", "slot"]
    # Ordered by time alone, a window reaches over all events of the same time.
    near = events.withColumn("near", F.max("click").over(Window.partitionBy(*keys).orderBy("ts"))).where(~is_click)
    earlier = Window.partitionBy("uid", "job_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = events.where(known).groupBy(*keys).agg(F.max("click").alias("click"))
    far = slots.select(*keys, F.max("click").over(earlier).alias("far"))
    found = near.join(far, keys, "left").withColumn("click", F.coalesce("near", "far"))
    return found.select(
        F.col("create_time").alias("conversion_id"), F.col("ts").alias("converted_at"), "job_id",
        F.col("click.create_time").alias("click_id"), *(F.col(f"click.{c}").alias(c) for c in source),
        ((F.unix_micros("ts") - F.unix_micros("click.ts")) / 1e6).alias("seconds_to_convert"))


def visitor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's visits with entry page, traffic source, jobs seen and outcome."""
    return sessions(TableSet(spark, base).tracking())


def conversion_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each conversion with the click, publisher and traffic source that brought it."""
    return attributed_conversions(TableSet(spark, base).tracking())


# DuckDB SQL stating what these jobs return, over views named after the tables.
VISITOR_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT create_time, uid, ts, job_id, custom_track, dl, rl, utm_source
  FROM tracking WHERE ts IS NOT NULL AND uid <> ''
),
p AS (SELECT *, lag(ts) OVER (PARTITION BY uid ORDER BY ts, create_time) AS before FROM e),
s AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before > INTERVAL 30 MINUTE)
              OVER (PARTITION BY uid ORDER BY ts, create_time ROWS UNBOUNDED PRECEDING) AS visit
  FROM p
)
SELECT uid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(DISTINCT nullif(job_id, 0)) AS jobs,
       count(*) FILTER (WHERE custom_track = 'click') AS clicks,
       count(*) FILTER (WHERE custom_track = 'conversion') AS conversions,
       (list(dl ORDER BY ts, create_time))[1] AS entry_page, (list(rl ORDER BY ts, create_time))[1] AS referrer,
       (list(utm_source ORDER BY ts, create_time))[1] AS utm_source
FROM s GROUP BY uid, visit
"""

CONVERSION_ATTRIBUTION_SQL = """
WITH e AS (
  SELECT DISTINCT create_time, ts, custom_track, uid, job_id, publisher_id, utm_source, utm_medium, utm_campaign
  FROM tracking WHERE ts IS NOT NULL
),
pairs AS (
  SELECT v.create_time AS conversion_id, v.ts AS converted_at, v.job_id, c.create_time AS click_id, c.publisher_id,
         c.utm_source, c.utm_medium, c.utm_campaign, (epoch_us(v.ts) - epoch_us(c.ts)) / 1e6 AS seconds_to_convert,
         row_number() OVER (PARTITION BY v.create_time ORDER BY c.ts DESC NULLS LAST, c.create_time DESC) AS nth
  FROM e v LEFT JOIN e c
    ON c.custom_track = 'click' AND c.uid = v.uid AND c.uid <> '' AND c.job_id = v.job_id AND c.job_id <> 0 AND c.ts <= v.ts
  WHERE v.custom_track = 'conversion'
)
SELECT * EXCLUDE (nth) FROM pairs WHERE nth = 1
"""
