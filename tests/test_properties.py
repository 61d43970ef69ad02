import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recruitflow import schemas as S
from recruitflow.functions.timeparts import INITIAL_MARK
from recruitflow.operators import fact as FT
from recruitflow.operators import metrics as M
from recruitflow.plans import scans
from tests import fixtures as FX

ACTIONS = ["click", "conversion", "qualified", "unqualified", "alive", None, "Click"]

# Made-up events for the properties: small id ranges so groups hold several events.
event = st.tuples(
    st.sampled_from(ACTIONS),
    st.one_of(st.none(), st.integers(0, 5)),
    st.one_of(st.none(), st.integers(0, 2)),
    st.one_of(st.none(), st.integers(0, 2)),
    st.integers(0, 7200),
)


def frame(spark, events):
    rows = [(f"c{i}", FX.DAY + dt.timedelta(seconds=sec), a, bid, job, pub, 1, None)
            for i, (a, bid, job, pub, sec) in enumerate(events)]
    return FX.tracking_from_rows(spark, rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=1, max_size=40), cuts=st.lists(st.integers(0, 40), max_size=3))
def test_merged_partials_equal_full_recompute(spark, events, cuts):
    bounds = sorted({0, len(events), *[min(c, len(events)) for c in cuts]})
    parts = []
    for lo, hi in zip(bounds, bounds[1:]):
        chunk = frame(spark, events).where(f"cast(substring(create_time, 2) as int) >= {lo} "
                                           f"and cast(substring(create_time, 2) as int) < {hi}")
        parts.append(FT.build_hourly_fact(chunk, FX.job(spark)))
    stored = parts[0]
    for p in parts[1:]:
        stored = stored.unionByName(p)
    merged = M.merge_partials(stored).drop("lastest_update_time", "sources")
    full = FT.build_hourly_fact(frame(spark, events), FX.job(spark)).drop("lastest_update_time", "sources")
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_cursor_reaches_the_parquet_scan(spark, sf_dir):
    plan = scans.incremental_scan(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_rollup_stays_in_the_jvm(spark, sf_dir):
    from recruitflow.plans import rollups
    plan = rollups.hourly_fact(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<create_time:string,bid:int,campaign_id:bigint,custom_track:string," in plan


def test_empty_fact_mark_is_the_initial_mark(spark):
    empty = spark.createDataFrame([], S.FACT)
    assert scans.read_mark(empty) == INITIAL_MARK


def test_rollup_shuffles_once_per_step(spark, sf_dir):
    import re
    from recruitflow.operators import metrics
    from recruitflow.sources.tables import TableSet
    tracking = TableSet(spark, sf_dir).tracking()

    def exchanges(df):
        return len(re.findall(r"Exchange hashpartitioning", df._jdf.queryExecution().executedPlan().toString()))

    assert exchanges(metrics.hourly_funnel_metrics(tracking, dedup=False)) == 1
    assert exchanges(metrics.hourly_funnel_metrics(tracking)) == 2
