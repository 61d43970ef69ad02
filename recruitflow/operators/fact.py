"""Shaping the hourly fact: company enrichment, warehouse column names, lineage and stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recruitflow.operators.events import timed
from recruitflow.operators.metrics import hourly_funnel_metrics
from recruitflow.schemas import FACT_COLUMNS

# Lineage label written to every fact row of a load from the event table.
DEFAULT_SOURCE_LABEL = "Cassandra"


def job_dimension(job: DataFrame) -> DataFrame:
    """The lookup the fact load joins: job id with its company, group and campaign."""
    return job.select(F.col("id").alias("job_id"), "company_id", "group_id", "campaign_id")


def with_company(metrics: DataFrame, job: DataFrame) -> DataFrame:
    """Adds each row's company from the job table (left join: unknown jobs keep a null company).

    The event's own campaign and group are kept; the job's are not used.
    """
    lookup = job.select(F.col("id").alias("job_id"), "company_id")
    return metrics.join(lookup, "job_id", "left")


def batch_stamp(events: DataFrame) -> Column:
    """Latest event time of a batch at full precision, any action, as a scalar subquery."""
    return timed(events).agg(F.max("ts")).scalar()


def shape_fact(df: DataFrame, stamp: Column, label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Orders the warehouse columns and adds the lineage label and load stamp."""
    return df.select(
        *[c for c in FACT_COLUMNS if c not in ("sources", "lastest_update_time")],
        F.lit(label).alias("sources"),
        stamp.cast("timestamp").alias("lastest_update_time"),
    )


def build_hourly_fact(batch: DataFrame, job: DataFrame, stamp: Column | None = None,
                      label: str = DEFAULT_SOURCE_LABEL, dedup: bool = True) -> DataFrame:
    """The hourly fact rows of one batch of tracking events.

    `stamp` defaults to the batch's latest event time; a load that already knows
    its stamp passes it as a literal so the batch is scanned once.
    """
    metrics = hourly_funnel_metrics(batch, dedup=dedup)
    return shape_fact(with_company(metrics, job), stamp if stamp is not None else batch_stamp(batch), label)
