import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recruitflow.functions.timeparts import INITIAL_MARK
from recruitflow.operators import fact as FT
from recruitflow.plans import refresh as R
from recruitflow.sources.fact_table import ChangedMeanwhile, FactTable
from tests import fixtures as FX


def test_missing_table_reads_empty_with_the_initial_mark(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/nothing-here")
    assert fact.read().count() == 0
    assert fact.mark() == INITIAL_MARK


def test_append_is_refused_when_planned_from_an_old_mark(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    rows = FT.build_hourly_fact(FX.tracking(spark), FX.job(spark))
    assert fact.append(rows, planned_mark=INITIAL_MARK)
    assert not fact.append(rows, planned_mark=INITIAL_MARK)
    assert fact.read().count() == 4
    assert fact.mark() == FX.at(11, 0)


def test_replace_dates_touches_only_the_dates_written(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    rows = FT.build_hourly_fact(FX.tracking(spark), FX.job(spark))
    fact.append(rows)
    other_day = rows.selectExpr("*").withColumn("dates", rows["dates"] + 1)
    fact.append(other_day)
    assert fact.read().count() == 8
    fact.replace_dates(rows.where("job_id = 7"))
    by_date = {r["dates"]: r["n"] for r in fact.read().groupBy("dates").count().withColumnRenamed("count", "n").collect()}
    assert by_date == {dt.date(2024, 3, 1): 2, dt.date(2024, 3, 2): 4}


def contents(fact):
    return sorted(map(str, fact.read().collect())), fact.mark()


@pytest.mark.parametrize("write", ["append", "compact", "merge", "rebuild"])
def test_stopped_write_changes_nothing_and_a_retry_completes_it(spark, scratch_dir, monkeypatch, write):
    job = FX.job(spark)
    fact = FactTable(spark, f"{scratch_dir}/fact")
    R.run_cycle(FX.tracking(spark, cycles=(1,)), job, fact)
    if write == "compact":  # needs a grain with several partials
        R.run_cycle(FX.tracking(spark), job, fact)
    day = dt.date(2024, 3, 1)
    run = {
        "append": lambda: R.run_cycle(FX.tracking(spark), job, fact), "compact": lambda: R.compact(fact),
        "merge": lambda: R.merge_cycle(FX.tracking(spark), job, fact), "rebuild": lambda: R.rebuild_dates(fact, FX.tracking(spark), job, day, day),
    }[write]
    before, folders, version = contents(fact), len(os.listdir(fact.path)), fact.snapshot().version

    def stop(self, new):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(FactTable, "_publish", stop)
        with pytest.raises(InterruptedError):
            run()
    assert len(os.listdir(fact.path)) == folders + 1  # all files were in place
    assert contents(fact) == before
    run()
    after = contents(fact)
    assert fact.snapshot().version == version + 1
    if write in ("append", "merge"):
        assert after[1] == FX.at(11, 0) and after[0] != before[0]
    if write == "compact":
        assert (len(before[0]), len(after[0])) == (5, 4)


def test_failing_task_leaves_the_old_contents(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    rows = FT.build_hourly_fact(FX.tracking(spark), FX.job(spark)).checkpoint()
    fact.append(rows)
    before = contents(fact)
    fails = F.udf(lambda job_id: 1 // (job_id - 8), "long")  # runs in the writing stage, after the last shuffle
    with pytest.raises(Exception, match="ZeroDivisionError"):
        fact.append(rows.withColumn("clicks", fails("job_id")))
    assert contents(fact) == before


def test_rebuild_empties_dates_without_events(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    rows = FT.build_hourly_fact(FX.tracking(spark), FX.job(spark))
    fact.append(rows.withColumn("dates", rows["dates"] + 1))
    R.rebuild_dates(fact, FX.tracking(spark), FX.job(spark), dt.date(2024, 3, 2), dt.date(2024, 3, 3))
    assert fact.read().count() == 0


def test_of_two_writers_one_publishes(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    rows = FT.build_hourly_fact(FX.tracking(spark), FX.job(spark))
    fact.append(rows)
    stale = fact.snapshot()
    fact.append(rows)
    with pytest.raises(ChangedMeanwhile):
        fact._publish(stale._replace(version=stale.version + 1))
    assert fact.read().count() == 8


def test_rewrite_made_from_an_older_snapshot_is_refused(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    job = FX.job(spark)
    R.run_cycle(FX.tracking(spark, cycles=(1,)), job, fact)
    seen = fact.snapshot()
    totals = R.compacted(fact.read(seen))
    R.run_cycle(FX.tracking(spark), job, fact)
    with pytest.raises(ChangedMeanwhile):
        fact.replace_dates(totals, made_from=seen)
    assert fact.read().count() == 5


def test_compaction_leaves_dates_without_repeated_grains(spark, scratch_dir):
    fact = FactTable(spark, f"{scratch_dir}/fact")
    R.run_cycle(FX.tracking(spark, cycles=(1,)), FX.job(spark), fact)
    before = fact.snapshot()
    R.compact(fact)
    assert fact.snapshot() == before
