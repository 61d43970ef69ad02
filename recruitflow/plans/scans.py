"""Table scans, the load cursor and high-water marks.

Marks are one-row aggregates. The cursor comparison is written as
`ts >= floor_to_second(mark) + 1 s`, a plain range predicate that Parquet
(and partition pruning on an event-date layout) can use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.functions.timeparts import (
    INITIAL_MARK, after_mark_second, from_micros, mark_literal, to_second,
)
from recruitflow.operators.fact import job_dimension as project_job_dimension
from recruitflow.sources.tables import TableSet

# Example cursor used by the scan and stamp queries: half a second past noon on 2024-03-21 UTC.
EXAMPLE_MARK = dt.datetime(2024, 3, 21, 12, 0, 0, 500000, tzinfo=dt.timezone.utc)


def scan_tracking(spark: SparkSession, base: str) -> DataFrame:
    """The stored event table with its declared 29-column schema."""
    return TableSet(spark, base).tracking()


def scan_job_table(spark: SparkSession, base: str) -> DataFrame:
    """The whole job table; Parquet splits the read across tasks."""
    return TableSet(spark, base).job()


def job_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The job lookup the fact load joins: job id, company, group and campaign."""
    return project_job_dimension(TableSet(spark, base).job())


def job_group_ids(spark: SparkSession, base: str) -> DataFrame:
    """The group id of every job that has one, duplicates kept."""
    return TableSet(spark, base).job().where(F.col("group_id").isNotNull()).select("group_id")


def distinct_publishers(spark: SparkSession, base: str) -> DataFrame:
    """Each publisher id once."""
    pub = TableSet(spark, base).publisher()
    return pub.where(F.col("id").isNotNull()).select(F.col("id").alias("publisher_id")).distinct()


def incremental(tracking: DataFrame, mark: dt.datetime) -> DataFrame:
    """Rows whose event time, cut to the second, is strictly after `mark`."""
    return tracking.where(after_mark_second("ts", mark))


def incremental_scan(spark: SparkSession, base: str, mark: dt.datetime = EXAMPLE_MARK) -> DataFrame:
    """Stored rows (repeats kept) timed after the mark's second, all columns."""
    return incremental(TableSet(spark, base).tracking(), mark)


def batch_stamp(spark: SparkSession, base: str, mark: dt.datetime = EXAMPLE_MARK) -> DataFrame:
    """Latest event time of the batch after `mark`, any action, microseconds kept."""
    batch = incremental(TableSet(spark, base).tracking(), mark)
    return batch.agg(F.max("ts").alias("lastest_update_time"))


def source_high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """Latest event time in the event table, with the fraction of a second dropped."""
    return TableSet(spark, base).tracking().agg(to_second(F.max("ts")).alias("source_mark"))


def fact_mark(fact: DataFrame) -> DataFrame:
    """The fact's high-water mark as a one-row frame: latest stamp, or the initial mark."""
    return fact.agg(F.coalesce(F.max("lastest_update_time"), mark_literal(INITIAL_MARK)).alias("mark"))


def sink_high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse fact's latest load stamp, or the initial mark when it is empty."""
    return fact_mark(TableSet(spark, base).fact_partials())


def read_mark(fact: DataFrame) -> dt.datetime:
    """Collects the fact's mark; only the one-row aggregate reaches the driver."""
    return from_micros(fact_mark(fact).select(F.unix_micros("mark").alias("m")).first()["m"])


def new_events(tracking: DataFrame, mark: dt.datetime) -> DataFrame:
    """One row: distinct events timed after the mark's second, and whether there are any."""
    batch = incremental(tracking, mark)
    n = batch.agg(F.count_distinct("create_time").alias("new_events"))
    return n.select("new_events", (F.col("new_events") > 0).alias("has_new"))


def count_new_events(spark: SparkSession, base: str) -> DataFrame:
    """Events newer than the warehouse fact's mark, deciding whether a refresh loads anything."""
    t = TableSet(spark, base)
    return new_events(t.tracking(), read_mark(t.fact_partials()))


_UTC_DATE = "CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE)"

# DuckDB SQL stating what the scans and marks return, over views named after the tables.
SCAN_TRACKING_SQL = "SELECT * FROM tracking"
SCAN_JOB_TABLE_SQL = "SELECT * FROM job"
JOB_DIMENSION_SQL = "SELECT id AS job_id, company_id, group_id, campaign_id FROM job"
JOB_GROUP_IDS_SQL = "SELECT group_id FROM job WHERE group_id IS NOT NULL"
DISTINCT_PUBLISHERS_SQL = "SELECT DISTINCT id AS publisher_id FROM publisher WHERE id IS NOT NULL"
INCREMENTAL_SCAN_SQL = """
SELECT * FROM tracking
WHERE ts IS NOT NULL AND date_trunc('second', ts) > TIMESTAMPTZ '2024-03-21 12:00:00.5+00'
"""
BATCH_STAMP_SQL = """
SELECT max(ts) AS lastest_update_time FROM tracking
WHERE ts IS NOT NULL AND date_trunc('second', ts) > TIMESTAMPTZ '2024-03-21 12:00:00.5+00'
"""
SOURCE_HIGH_WATER_MARK_SQL = "SELECT date_trunc('second', max(ts)) AS source_mark FROM tracking"
SINK_HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(lastest_update_time), TIMESTAMPTZ '1998-01-01 23:59:59+00') AS mark FROM fact_partials
"""
COUNT_NEW_EVENTS_SQL = """
WITH m AS (SELECT coalesce(max(lastest_update_time), TIMESTAMPTZ '1998-01-01 23:59:59+00') AS mark FROM fact_partials),
n AS (SELECT count(DISTINCT create_time) AS new_events FROM tracking, m
      WHERE ts IS NOT NULL AND date_trunc('second', ts) > m.mark)
SELECT new_events, new_events > 0 AS has_new FROM n
"""
