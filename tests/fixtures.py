"""A small hand-worked event table covering the fact rules (times made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow import schemas as S

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def at(h, m, s=0, us=0):
    return DAY.replace(hour=h, minute=m, second=s, microsecond=us)


# create_time, cycle it arrives for, ts, action, bid, job, publisher, campaign, group
EVENTS = [
    ("e01", 1, at(10, 0), "click", 1, 7, 1, 4, None),
    ("e02", 1, at(10, 5), "click", 1, 7, 1, 4, 0),
    ("e03", 1, at(10, 10), "click", None, 7, 1, 4, None),
    ("e04", 1, at(10, 20), "conversion", 5, 7, 1, 4, None),
    ("e05", 1, at(10, 25), "qualified", None, 8, None, None, None),
    ("e06", 1, at(10, 26), "unqualified", None, None, None, None, None),
    ("e07", 1, at(10, 27), None, 1, 7, 1, 4, None),
    ("e08", 1, at(10, 28), "Click", 1, 7, 1, 4, None),
    ("e09", 1, at(10, 30, 0, 250000), "alive", None, 9, None, None, None),
    ("e10", 1, None, "click", 1, 7, 1, 4, None),
    ("e11", 2, at(10, 30, 0, 750000), "click", 0, 7, 1, 4, None),
    ("e12", 2, at(10, 15), "click", 0, 7, 1, 4, None),
    ("e13", 2, at(10, 59, 59, 999000), "click", 0, 7, 1, 4, None),
    ("e14", 2, at(11, 0), "click", 2, 7, 1, 4, None),
]


def tracking(spark: SparkSession, cycles=(1, 2), copies: int = 1) -> DataFrame:
    rows = [r for r in EVENTS if r[1] in cycles] * copies
    return tracking_from_rows(spark, [(r[0], r[2], r[3], r[4], r[5], r[6], r[7], r[8]) for r in rows])


def tracking_from_rows(spark: SparkSession, rows) -> DataFrame:
    """Rows of (create_time, ts, action, bid, job, publisher, campaign, group) padded to the event table."""
    df = spark.createDataFrame(
        rows,
        "create_time string, ts timestamp, custom_track string, bid int, job_id bigint, publisher_id bigint, "
        "campaign_id bigint, group_id bigint")
    present = set(df.columns)
    return df.select(*[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in S.TRACKING.fields])


def job(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(7, 70, 9, 99, "Engineer", 1, None)], S.JOB)


def key(row):
    return (row["job_id"], row["hours"], row["publisher_id"], row["campaign_id"], row["group_id"])


def metrics(row):
    return (row["company_id"], row["disqualified_application"], row["qualified_application"], row["conversion"],
            row["clicks"], row["bid_set"], row["spend_hour"])
