"""Visits, attribution, budgets, the reporting table and backfills; all events here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from recruitflow.plans import journeys, reports, rollups
from recruitflow.sources.fact_table import FactTable
from tests import fixtures as fx
from tests.compare import assert_matches_sql

CASES = [
    (journeys.visitor_sessions, journeys.VISITOR_SESSIONS_SQL),
    (journeys.conversion_attribution, journeys.CONVERSION_ATTRIBUTION_SQL),
    (reports.budget_exhaustion, reports.BUDGET_EXHAUSTION_SQL),
    (rollups.reporting_table, rollups.REPORTING_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir, job.__name__)


def events(spark, rows):
    """Rows of (create_time, ts, action, job) of one visitor."""
    table = fx.tracking_from_rows(spark, [(c, ts, action, 1, job, 1, 1, 1) for c, ts, action, job in rows])
    return table.withColumn("uid", F.lit("v")).withColumn("dl", F.col("create_time"))


def test_a_pause_of_exactly_half_an_hour_stays_in_the_visit(spark):
    rows = [("a", fx.at(9, 59), "click", 7), ("b", fx.at(10, 29), "alive", 0), ("c", fx.at(10, 59, 0, 1), "click", 7),
            ("d", fx.at(10, 59, 0, 1), "conversion", 8)]
    visits = journeys.sessions(events(spark, rows + rows[:1])).orderBy("session_start").collect()
    assert [(v.events, v.jobs, v.clicks, v.conversions, v.entry_page) for v in visits] == [(2, 1, 1, 0, "a"), (2, 2, 1, 1, "c")]


def test_conversions_find_clicks_of_the_same_time_and_of_earlier_slots(spark):
    rows = [("a", fx.at(1, 0), "click", 7), ("b", fx.at(1, 0), "click", 7), ("c", fx.at(9, 0), "conversion", 7),
            ("d", fx.at(9, 30), "click", 8), ("e", fx.at(9, 30), "conversion", 8), ("f", fx.at(9, 40), "conversion", 0)]
    found = journeys.attributed_conversions(events(spark, rows))
    assert {(r.conversion_id, r.click_id, r.seconds_to_convert) for r in found.collect()} == {
        ("c", "b", 28800.0), ("e", "d", 0.0), ("f", None, None)}


class Stopped(Exception):
    """Stands for a process that ends before it publishes its fact rows."""


class StoppingTable(FactTable):
    def _publish(self, new):
        raise Stopped
