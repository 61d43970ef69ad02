"""Repairing the event table and the fact after an ingest outage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from recruitflow.functions.timeparts import at_or_before_mark_second, mark_literal
from recruitflow.operators import messages as MSG
from recruitflow.operators.fact import build_hourly_fact
from recruitflow.sources.fact_table import FactTable
from recruitflow.streaming.ingest import POSITION, event_table, with_event_date


def missing_events(topic: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid events of the topic that are not stored, one per create_time: the copy that the broker took first."""
    valid = MSG.accepted(MSG.check_messages(topic))
    return MSG.earliest_copy(valid.join(stored.select("create_time"), "create_time", "left_anti"))


def backfill(topic: DataFrame, events: str, job: DataFrame, fact: FactTable, run: int) -> DataFrame:
    """Stores the topic's missing events in the event table under `events`, and adds to the fact those that
    the next refresh would skip, as they are timed up to its mark. Returns the fact rows that the run added.

    `run`, a negative number, names the repair.
    A run that stopped halfway is finished by repeating it with its number, and repeating a finished one
    changes nothing. The ingest may go on meanwhile, once it has passed the outage.
    """
    table, load = event_table(topic.sparkSession, events), f"backfill{run}"
    while not fact.has_load(load):
        mark = fact.mark()
        missing = missing_events(topic, table.copies(other_than=run))
        table.write(with_event_date(MSG.as_tracking_rows(missing, POSITION)), run)
        added = table.batch(run).where(at_or_before_mark_second("ts", mark))
        if fact.append(build_hourly_fact(added, job, stamp=mark_literal(mark)), planned_mark=mark, load=load):
            break
    return fact.rows_of(load)
