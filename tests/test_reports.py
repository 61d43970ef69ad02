import pytest

from recruitflow.plans import reports
from tests.compare import assert_matches_sql, duck, spark_rows

CASES = [
    ("daily_publisher_performance", reports.daily_publisher_performance, reports.DAILY_PUBLISHER_PERFORMANCE_SQL),
    ("campaign_daily_performance", reports.campaign_daily_performance, reports.CAMPAIGN_DAILY_PERFORMANCE_SQL),
    ("company_daily_spend", reports.company_daily_spend, reports.COMPANY_DAILY_SPEND_SQL),
    ("campaign_budget_usage", reports.campaign_budget_usage, reports.CAMPAIGN_BUDGET_USAGE_SQL),
    ("top_jobs_by_clicks", reports.top_jobs_by_clicks, reports.TOP_JOBS_BY_CLICKS_SQL),
    ("top_publishers_by_spend", reports.top_publishers_by_spend, reports.TOP_PUBLISHERS_BY_SPEND_SQL),
    ("orphan_job_events", reports.orphan_job_events, reports.ORPHAN_JOB_EVENTS_SQL),
    ("hourly_event_volume", reports.hourly_event_volume, reports.HOURLY_EVENT_VOLUME_SQL),
    ("job_funnel_rates", reports.job_funnel_rates, reports.JOB_FUNNEL_RATES_SQL),
    ("duplicate_event_report", reports.duplicate_event_report, reports.DUPLICATE_EVENT_REPORT_SQL),
    ("unknown_action_report", reports.unknown_action_report, reports.UNKNOWN_ACTION_REPORT_SQL),
    ("publisher_bid_bounds_check", reports.publisher_bid_bounds_check, reports.PUBLISHER_BID_BOUNDS_CHECK_SQL),
    ("events_outside_campaign_dates", reports.events_outside_campaign_dates,
     reports.EVENTS_OUTSIDE_CAMPAIGN_DATES_SQL),
    ("event_campaign_mismatch", reports.event_campaign_mismatch, reports.EVENT_CAMPAIGN_MISMATCH_SQL),
    ("publisher_hourly_ctr", reports.publisher_hourly_ctr, reports.PUBLISHER_HOURLY_CTR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, sf_dir, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir, name)


def test_distinct_visitors_within_error(spark, sf_dir):
    got = {(r[0], r[1]): r[2] for r in spark_rows(reports.approx_distinct_visitors(spark, sf_dir))}
    exact = duck(sf_dir).execute("""
        SELECT coalesce(publisher_id, 0), CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE),
               count(DISTINCT uid)
        FROM tracking WHERE ts IS NOT NULL AND uid IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    errors = []
    for p, d, n in exact:
        err = abs(got[(p, d)] - n) / n
        assert err <= 0.05
        errors.append(err)
    assert sum(errors) / len(errors) <= 0.02


def test_click_bid_quantiles_within_rank_error(spark, sf_dir):
    got = {r[0]: r for r in spark_rows(reports.approx_click_bid_quantiles(spark, sf_dir))}
    bids = duck(sf_dir).execute("""
        SELECT coalesce(publisher_id, 0), list(bid ORDER BY bid)
        FROM (SELECT DISTINCT create_time, publisher_id, bid FROM tracking
              WHERE ts IS NOT NULL AND custom_track = 'click' AND bid IS NOT NULL)
        GROUP BY 1""").fetchall()
    assert len(got) == len(bids)
    for p, values in bids:
        n = len(values)
        _, clicks, p50, p95 = got[p]
        assert clicks == n
        tol = max(1.0, 0.01 * n)
        for q, v in ((0.5, p50), (0.95, p95)):
            ranks = [i for i, b in enumerate(values) if b == v]
            assert ranks, (p, q, v)
            assert min(abs(i - q * n) for i in ranks) <= tol + 1, (p, q, v)
