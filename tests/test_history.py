import datetime as dt

import pytest
from pyspark.sql import types as T

from recruitflow.plans.history import clicks_by_version
from recruitflow.sources.history import HistoryTable
from tests import fixtures as FX

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("title", T.StringType())])
# Made-up exports: 2 changes to null and back, 3 leaves and returns, 4 comes late.
EXPORTS = [
    [(1, "a"), (2, "b"), (3, None)],
    [(1, "a"), (2, None)],
    [(1, "a"), (2, "b"), (3, None), (4, "d")],
]


def at(day):
    return dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)


@pytest.fixture()
def history(spark, scratch_dir):
    table = HistoryTable(spark, f"{scratch_dir}/history", SCHEMA)
    for day, rows in enumerate(EXPORTS, 1):
        for _ in range(2):  # applying an export twice changes nothing
            table.apply(spark.createDataFrame(rows, SCHEMA), at(day))
    return table


def test_versions_valid_at_an_export_are_that_export(history):
    versions = [(r.id, r.title, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.read().collect()]
    for day, rows in enumerate(EXPORTS, 1):
        assert sorted((i, t) for i, t, since, until in versions if since <= day and (until is None or until > day)) == rows
    assert len(versions) == 7 and history.exports() == [at(1), at(2), at(3)]


def test_older_exports_are_refused_and_failures_change_nothing(spark, history, monkeypatch):
    with pytest.raises(ValueError):
        history.apply(spark.createDataFrame(EXPORTS[0], SCHEMA), at(1) + dt.timedelta(hours=1))
    before = sorted(map(str, history.read().collect()))
    with monkeypatch.context() as killed:
        killed.setattr(history.snapshots, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("killed")))
        with pytest.raises(RuntimeError, match="killed"):
            history.apply(spark.createDataFrame([], SCHEMA), at(4))
    assert sorted(map(str, history.read().collect())) == before
    history.apply(spark.createDataFrame([], SCHEMA), at(4))
    assert history.read().where("valid_to IS NULL").count() == 0 and history.read().count() == 7


def test_clicks_go_to_the_version_of_their_time(spark, history):
    times = [at(1), at(2) - dt.timedelta(microseconds=1), at(2), at(3), at(9), at(1) - dt.timedelta(seconds=1), None]
    events = FX.tracking_from_rows(spark, [(f"e{i}", t, "click", 2, 2, 1, 1, 1) for i, t in enumerate(times)])
    found = clicks_by_version(history, events.union(events)).where("id = 2").collect()
    assert sorted((r.valid_from.day, r.title, r.clicks, r.spend) for r in found) == [(1, "b", 2, 4), (2, None, 1, 2), (3, "b", 2, 4)]
    assert clicks_by_version(history, events).count() == 7
