import datetime as dt

import pyarrow.parquet as pq

from recruitflow.functions.timeparts import from_micros
from recruitflow.operators import fact as FT
from recruitflow.operators import metrics as M
from recruitflow.plans import refresh as R
from recruitflow.plans import replay as RP
from recruitflow.sources.fact_table import FactTable
from tests import fixtures as FX
from tests.compare import assert_matches_sql
from tests.wire_rules import check, parse_ts

CYCLE1 = {
    (7, 10, 1, 4, 0): (70, None, None, 1, 3, 0.67, 2),
    (8, 10, 0, 0, 0): (None, None, 1, None, None, None, None),
    (0, 10, 0, 0, 0): (None, 1, None, None, None, None, None),
}
CYCLE2 = {
    (7, 10, 1, 4, 0): (70, None, None, None, 1, 0.0, 0),
    (7, 11, 1, 4, 0): (70, None, None, None, 1, 2.0, 2),
}
FULL = {
    (7, 10, 1, 4, 0): (70, None, None, 1, 6, 0.33, 2),
    (7, 11, 1, 4, 0): (70, None, None, None, 1, 2.0, 2),
    (8, 10, 0, 0, 0): (None, None, 1, None, None, None, None),
    (0, 10, 0, 0, 0): (None, 1, None, None, None, None, None),
}


def as_map(rows):
    return {FX.key(r): FX.metrics(r) for r in rows}


def utc(value):
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value


def test_full_load_follows_fact_rules(spark):
    rows = FT.build_hourly_fact(FX.tracking(spark, copies=2), FX.job(spark)).collect()
    assert as_map(rows) == FULL
    assert {utc(r["lastest_update_time"]) for r in rows} == {FX.at(11, 0)}
    assert {r["sources"] for r in rows} == {"Cassandra"}


def test_two_cycles_then_idle(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    job = FX.job(spark)
    first = R.run_cycle(FX.tracking(spark, cycles=(1,)), job, fact)
    assert first.stamp == FX.at(10, 30, 0, 250000)
    assert as_map(first.rows.collect()) == CYCLE1
    second = R.run_cycle(FX.tracking(spark), job, fact)
    assert second.stamp == FX.at(11, 0)
    assert as_map(second.rows.collect()) == CYCLE2
    assert R.run_cycle(FX.tracking(spark), job, fact).stamp is None
    assert fact.read().count() == 5
    merged = {FX.key(r): r for r in M.merge_partials(fact.read()).collect()}
    assert merged[(7, 10, 1, 4, 0)]["clicks"] == 4 and merged[(7, 10, 1, 4, 0)]["bid_set"] == 0.5


def test_repeated_write_is_skipped(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    plan = R.plan_cycle(FX.tracking(spark), FX.job(spark), fact.mark())
    assert fact.append(plan.rows, planned_mark=plan.mark)
    assert not fact.append(plan.rows, planned_mark=plan.mark)
    assert fact.read().count() == 4
    assert R.run_until_idle(FX.tracking(spark), FX.job(spark), fact) == 0


def test_half_up_rounding_of_ties(spark):
    rows = [(f"r{i}", FX.at(12, i), "click", 1 if i == 0 else 0, 5, 5, 5, 5) for i in range(8)]
    df = spark.createDataFrame(rows, "create_time string, ts timestamp, custom_track string, bid int, "
                                     "job_id bigint, publisher_id bigint, campaign_id bigint, group_id bigint")
    out = M.hourly_funnel_metrics(df).collect()
    assert [r["bid_set"] for r in out] == [0.13]


def test_compaction_keeps_mark_and_is_stable(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    R.run_cycle(FX.tracking(spark, cycles=(1,)), FX.job(spark), fact)
    R.run_cycle(FX.tracking(spark), FX.job(spark), fact)
    before = fact.mark()
    R.compact(fact)
    assert fact.mark() == before
    rows = fact.read().collect()
    assert len(rows) == 4
    again = R.compacted(fact.read()).collect()
    assert as_map(again) == as_map(rows)


def test_merge_cycle_adds_to_totals(spark, scratch_dir):
    totals = FactTable(spark, f"{scratch_dir}/fact")
    R.run_cycle(FX.tracking(spark, cycles=(1,)), FX.job(spark), totals)
    R.compact(totals)
    R.merge_cycle(FX.tracking(spark), FX.job(spark), totals)
    merged = {FX.key(r): r for r in totals.read().collect()}
    assert merged[(7, 10, 1, 4, 0)]["clicks"] == 4 and merged[(7, 10, 1, 4, 0)]["bid_set"] == 0.5
    assert merged[(7, 11, 1, 4, 0)]["clicks"] == 1
    assert utc(merged[(8, 10, 0, 0, 0)]["lastest_update_time"]) == FX.at(10, 30, 0, 250000)
    assert R.merge_cycle(FX.tracking(spark), FX.job(spark), totals).rows is None
    assert len(totals.read().collect()) == 4


def test_rebuild_keeps_other_dates_and_mark(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    R.run_cycle(FX.tracking(spark), FX.job(spark), fact)
    mark = fact.mark()
    R.rebuild_dates(fact, FX.tracking(spark), FX.job(spark), dt.date(2024, 3, 1), dt.date(2024, 3, 1))
    assert fact.mark() == mark
    assert as_map(fact.read().collect()) == FULL


def test_refresh_fact_company_matches_oracle(spark, sf_dir):
    assert_matches_sql(R.refresh_fact_company(spark, sf_dir), R.REFRESH_FACT_COMPANY_SQL, sf_dir,
                       "refresh_fact_company")


def test_fact_reconciliation_matches_oracle(spark, sf_dir):
    assert_matches_sql(R.fact_reconciliation(spark, sf_dir), R.FACT_RECONCILIATION_SQL, sf_dir,
                       "fact_reconciliation")


def simulate_polling(sf_dir):
    """Brute force: run every hourly cycle over the topic one after another in plain Python."""
    topic = pq.read_table(f"{sf_dir}/wire_messages.parquet").to_pylist()
    first = {}
    for r in sorted(topic, key=lambda r: (r["broker_time"], r["partition_id"], r["msg_offset"])):
        reason, obj = check(r["value"])
        if reason is None and obj["create_time"] not in first:
            first[obj["create_time"]] = (r["broker_time"], obj)
    events = [(b, o, parse_ts(o["ts"]).replace(tzinfo=dt.timezone.utc)) for b, o in first.values()
              if o["ts"] is not None]
    start = min(b for b, _ in first.values()).replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    end = max(b for b, _ in first.values()).replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1)
    mark = dt.datetime(1998, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
    loads = {}
    h = start
    while h <= end:
        batch = [(o, ts) for b, o, ts in events if b < h and ts > mark]
        counted = [(o, ts) for o, ts in batch if o["custom_track"] in ("click", "conversion", "qualified", "unqualified")]
        if counted:
            stamp = max(ts for _, ts in batch)
            for o, ts in counted:
                grain = (o["job_id"] or 0, ts.date(), ts.hour, o["publisher_id"] or 0, o["campaign_id"] or 0,
                         o["group_id"] or 0, stamp)
                c = loads.setdefault(grain, {"click": 0, "spend": 0, "conversion": 0, "qualified": 0,
                                             "unqualified": 0})
                c[o["custom_track"]] += 1
                if o["custom_track"] == "click":
                    c["spend"] += o["bid"] or 0
            mark = stamp
        h += dt.timedelta(hours=1)
    return loads


def test_replay_matches_hour_by_hour_simulation(spark, sf_dir):
    expected = simulate_polling(sf_dir)
    got = {}
    for r in RP.replay_polling_refresh(spark, sf_dir).collect():
        grain = (r["job_id"], r["dates"], r["hours"], r["publisher_id"], r["campaign_id"], r["group_id"],
                 utc(r["lastest_update_time"]))
        assert grain not in got
        got[grain] = {"click": r["clicks"] or 0, "spend": r["spend_hour"] or 0, "conversion": r["conversion"] or 0,
                      "qualified": r["qualified_application"] or 0, "unqualified": r["disqualified_application"] or 0}
    assert got == expected


def test_from_micros_round_trip():
    assert from_micros(0) == dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)



def test_replay_matches_simulation_on_odd_tables(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    expected = simulate_polling(odd)
    got = {}
    for r in RP.replay_polling_refresh(spark, odd).collect():
        grain = (r["job_id"], r["dates"], r["hours"], r["publisher_id"], r["campaign_id"], r["group_id"],
                 utc(r["lastest_update_time"]))
        got[grain] = {"click": r["clicks"] or 0, "spend": r["spend_hour"] or 0, "conversion": r["conversion"] or 0,
                      "qualified": r["qualified_application"] or 0, "unqualified": r["disqualified_application"] or 0}
    assert got == expected
