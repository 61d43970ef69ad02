"""Replaying the hourly polling refresh over message arrival.

A polling refresh runs at each whole hour H, sees the events whose broker time
is before H, and loads those timed (to the second) after the fact's mark. Wire
times are whole seconds, so with PA(H) / PC(H) the latest event time of all /
of counted events seen by H, cycle H loads exactly when PC(H) > mark, and the
new mark is PA(H). Every event therefore loads in the first loading cycle at or
after its arrival cycle, provided its time is after the mark before its arrival
cycle; otherwise the cursor skips it forever.

The replay computes per-arrival-hour maxima with one aggregate, walks the
cycle summary (one row per hour, bounded by the time span and not by the event
volume) to find loading cycles and their marks, then builds every cycle's fact
rows in one grouped pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.functions.timeparts import INITIAL_MARK, utc_hour_start
from recruitflow.operators import fact as FT
from recruitflow.operators import messages as MSG
from recruitflow.operators.partitioning import spread
from recruitflow.operators.events import with_grain
from recruitflow.operators.metrics import funnel_from_grain
from recruitflow.schemas import COUNTED_ACTIONS, FACT_COLUMNS, GRAIN
from recruitflow.session import ensure_checkpoint_dir
from recruitflow.sources.tables import TableSet

# The initial mark in Unix microseconds.
_INITIAL_MICROS = int((INITIAL_MARK - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def cycle_schedule(events: DataFrame) -> DataFrame:
    """Per arrival hour: the mark before its cycle, the cycle that loads its events, and that cycle's stamp."""
    spark = events.sparkSession
    arrivals = events.where(F.col("ts").isNotNull()).select(
        (utc_hour_start("broker_time") + F.expr("INTERVAL 1 HOUR")).alias("arrival"),
        "ts", F.col("custom_track").isin(list(COUNTED_ACTIONS)).alias("counted"))
    per_hour = arrivals.groupBy("arrival").agg(
        F.max("ts").alias("top"), F.max(F.when(F.col("counted"), F.col("ts"))).alias("top_counted"))
    hours = sorted(
        (r[0], r[1], r[2]) for r in per_hour.select(
            F.unix_micros("arrival"), F.unix_micros("top"), F.unix_micros("top_counted")).collect())
    mark = _INITIAL_MICROS
    seen_all = seen_counted = None
    marks_before, loads = [], []
    for arrival, top, top_counted in hours:
        marks_before.append(mark)
        seen_all = top if seen_all is None else max(seen_all, top)
        if top_counted is not None:
            seen_counted = top_counted if seen_counted is None else max(seen_counted, top_counted)
        if seen_counted is not None and seen_counted > mark:
            mark = seen_all
            loads.append((arrival, mark))
        else:
            loads.append(None)
    rows, next_load = [], None
    for i in range(len(hours) - 1, -1, -1):
        if loads[i] is not None:
            next_load = loads[i]
        load_cycle, stamp = next_load if next_load is not None else (None, None)
        rows.append((hours[i][0], marks_before[i], load_cycle, stamp))
    micros = spark.createDataFrame(rows, "arrival long, mark_before long, load_cycle long, stamp long")
    return micros.select(*[F.timestamp_micros(c).alias(c) for c in micros.columns])


def replay_polling(events: DataFrame, job: DataFrame) -> DataFrame:
    """All fact rows the hourly polling refresh appends, in one pass over the events.

    The events are read twice (per-hour summary, then the rows), so they are
    checkpointed once to the session's checkpoint folder instead of being
    decoded and deduplicated twice.
    """
    ensure_checkpoint_dir(events.sparkSession)
    events = events.where(F.col("ts").isNotNull()).checkpoint(eager=True)
    schedule = cycle_schedule(events)
    arrived = events.where(F.col("ts").isNotNull()).withColumn(
        "arrival", utc_hour_start("broker_time") + F.expr("INTERVAL 1 HOUR"))
    loaded = (arrived.join(schedule, "arrival", "inner")
              .where(F.col("load_cycle").isNotNull() & (F.unix_seconds("ts") > F.unix_seconds("mark_before"))))
    ev = loaded.select("create_time", "custom_track", "bid", "job_id", "publisher_id", "campaign_id",
                       "group_id", "ts", "stamp")
    per_cycle = funnel_from_grain(with_grain(ev.where(F.col("custom_track").isin(list(COUNTED_ACTIONS))),
                                             extra=["stamp"]), keys=[*GRAIN, "stamp"])
    enriched = FT.with_company(per_cycle, job)
    return enriched.select(
        *[c for c in FACT_COLUMNS if c not in ("sources", "lastest_update_time")],
        F.lit(FT.DEFAULT_SOURCE_LABEL).alias("sources"), F.col("stamp").alias("lastest_update_time"))


def replay_polling_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Replays hourly polling cycles over topic arrival and returns every appended fact row."""
    t = TableSet(spark, base)
    return replay_polling(MSG.wire_events(spread(t.wire_messages())), t.job())
