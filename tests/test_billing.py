"""Invoices for clicks; all clicks here are made up for the test."""

import random

from pyspark.sql import functions as F

from recruitflow.plans import billing
from tests import fixtures as fx
from tests.compare import assert_matches_sql

HOUR = 3_600_000_000


def test_matches_sql(spark, sf_dir):
    assert_matches_sql(billing.company_invoices(spark, sf_dir), billing.COMPANY_INVOICES_SQL, sf_dir, "company_invoices")


def clicks(spark, rows):
    """Rows of (uid, job, microseconds, create_time)."""
    table = spark.createDataFrame(rows, "uid string, job_id long, at long, create_time string")
    return table.select("uid", "job_id", F.struct(F.timestamp_micros("at").alias("ts"), "create_time").alias("click"))


def paid_one_by_one(rows):
    last, paid = {}, []
    for uid, job, at, name in sorted(rows, key=lambda r: (r[2], r[3])):
        if (uid, job) not in last or at - last[uid, job] >= 24 * HOUR:
            last[uid, job] = at
            paid.append(name)
    return sorted(paid)


def test_long_histories_equal_a_walk_through_them(spark):
    rng = random.Random(5)
    rows = [("crawler", 7, rng.randrange(60 * 24) * HOUR // rng.choice([1, 7]), f"c{n:04}") for n in range(3000)]
    rows += [(f"v{rng.randrange(20)}", rng.randrange(3), rng.randrange(-200, 400) * HOUR // 2, f"v{n:04}") for n in range(1500)]
    rows += [("daily", 1, day * 24 * HOUR, f"d{day:04}") for day in range(70)]  # each exactly a day after the last
    rows += [("early", 1, day * (24 * HOUR - 1), f"e{day:04}") for day in range(9)]
    found = sorted(r.create_time for r in billing.paid_clicks(clicks(spark, rows)).collect())
    assert found == paid_one_by_one(rows)


def test_clicks_without_visitor_or_job_are_all_paid(spark):
    rows = [(f"e{n}", fx.at(9, n), "click", 2, job, 1, None, 1) for n, job in enumerate([7, 7, 0, 0, None, None, 999, 999])]
    events = fx.tracking_from_rows(spark, rows + rows[:3])
    company = spark.createDataFrame([(70, "Acme", 5)], "id long, name string, billing_id long")
    owed = lambda uid: {(r.company_id, r.company_name, r.campaign_id, r.clicks, r.repeat_clicks, r.amount) for r in billing.invoices(
        events.withColumn("uid", F.lit(uid).cast("string")), fx.job(spark), company).collect()}
    assert owed(None) == owed("") == {(70, "Acme", 0, 2, 0, 4), (None, None, 0, 6, 0, 12)}
    assert owed("v") == {(70, "Acme", 0, 2, 1, 2), (None, None, 0, 6, 1, 10)}


def test_no_clicks(spark):
    company = spark.createDataFrame([], "id long, name string, billing_id long")
    assert billing.invoices(fx.tracking(spark).limit(0), fx.job(spark), company).count() == 0
