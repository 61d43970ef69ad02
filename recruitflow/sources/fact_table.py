"""The warehouse hourly fact stored as Parquet, with all-or-nothing writes.

Every write, be it an appended load or a rewrite of some dates, goes to a folder
of its own: `load=<id>/dates=<date>/`. It counts once the next numbered snapshot
names it among the live date folders, with the high-water mark. Readers use the latest
snapshot only, so they see a write whole or not at all, and a write that stopped
halfway leaves the old contents.

Folders that no snapshot names any more stay until the table's owner clears them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.functions.timeparts import INITIAL_MARK, from_micros, mark_literal
from recruitflow.schemas import FACT, FACT_COLUMNS
from recruitflow.sources.snapshots import ChangedMeanwhile, Snapshots

PARTITION_COLUMN = "dates"


class Snapshot(NamedTuple):
    """What the table holds: the live folders (relative paths), the latest load stamp in microseconds
    and the names of the named loads."""

    version: int = 0
    folders: tuple[str, ...] = ()
    mark: int | None = None
    loads: tuple[str, ...] = ()

    @property
    def latest_stamp(self) -> dt.datetime:
        """The high-water mark, or the initial mark when nothing is loaded."""
        return from_micros(self.mark) or INITIAL_MARK


class FactTable:
    """An hourly fact under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.snapshots = Snapshots(spark, path)
        self.path = self.snapshots.path

    def snapshot(self) -> Snapshot:
        """The latest published contents."""
        version, about = self.snapshots.latest()
        return Snapshot(version, tuple(about["folders"]), about["mark"], tuple(about.get("loads", ()))) if version else Snapshot()

    def _publish(self, new: Snapshot) -> None:
        self.snapshots.publish(new.version, {"folders": new.folders, "mark": new.mark, "loads": new.loads})

    def _write(self, rows: DataFrame, name: str = "") -> tuple[tuple[str, ...], int | None]:
        """Writes rows to a new folder, unseen by readers; returns its date folders and latest stamp."""
        load = f"load={name}-{uuid.uuid4().hex}" if name else f"load={uuid.uuid4().hex}"
        # Adaptive execution splits a heavy date into files of the advisory size and merges small ones.
        (rows.select(*FACT_COLUMNS).hint("rebalance", PARTITION_COLUMN)
         .write.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{load}"))
        folders = tuple(f"{load}/{name}" for name in self.snapshots.names(load) if name.startswith(f"{PARTITION_COLUMN}="))
        return folders, self._read(folders).agg(F.unix_micros(F.max("lastest_update_time"))).first()[0]

    def _read(self, folders: tuple[str, ...]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], FACT).select(*FACT_COLUMNS)
        reader = self.spark.read.schema(FACT).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{f}" for f in folders)).select(*FACT_COLUMNS)

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """All partial rows of a snapshot, by default the latest, in warehouse column order."""
        return self._read((snapshot or self.snapshot()).folders)

    def mark(self) -> dt.datetime:
        """The latest load stamp, or the initial mark when nothing is loaded."""
        return self.snapshot().latest_stamp

    def rows_of_load(self, stamp: dt.datetime, after: dt.datetime | None = None) -> DataFrame:
        """The rows of the load stamped `stamp` (stamps rise strictly from load to load).

        `after`, the mark the load started from, limits the read to date
        partitions that can hold its rows.
        """
        rows = self.read().where(F.col("lastest_update_time") == mark_literal(stamp))
        if after is not None:
            rows = rows.where(F.col(PARTITION_COLUMN) >= F.lit(after.date()))
        return rows

    def has_load(self, name: str) -> bool:
        """Whether a load of this name was appended, even if its rows were rewritten since."""
        return name in self.snapshot().loads

    def rows_of(self, name: str) -> DataFrame:
        """The rows of the load of this name, as far as they stand as they were appended."""
        return self._read(tuple(f for f in self.snapshot().folders if f.startswith(f"load={name}-")))

    def append(self, rows: DataFrame, planned_mark: dt.datetime | None = None, load: str = "") -> bool:
        """Appends one load's rows; returns False, adding nothing, when the mark moved on from `planned_mark`
        or a load named `load` is there already."""
        skip = lambda now: (planned_mark is not None and now.latest_stamp != planned_mark) or load in now.loads
        if skip(self.snapshot()):
            return False
        folders, stamp = self._write(rows, load)
        while True:
            now = self.snapshot()
            if skip(now):
                return False
            latest = max(filter(None, (now.mark, stamp)), default=None)
            try:
                self._publish(Snapshot(now.version + 1, now.folders + folders, latest, now.loads + (load,) * bool(load)))
                return True
            except ChangedMeanwhile:
                continue  # look at what the other writer did

    def replace_dates(self, rows: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
                      made_from: Snapshot | None = None) -> None:
        """Replaces the dates in `rows`, and all others from `first` to `last`, in one step.

        `made_from` is the snapshot that `rows` were computed from, if any. Raises `ChangedMeanwhile`, leaving
        the table as it is, if another write was published since then.
        """
        before = made_from or self.snapshot()
        folders, stamp = self._write(rows)
        date = lambda folder: folder.rpartition("=")[2]
        written = {date(f) for f in folders}
        gone = lambda d: d in written or (first is not None and first.isoformat() <= d <= last.isoformat())
        kept = tuple(f for f in before.folders if not gone(date(f)))
        latest = max(filter(None, (before.mark, stamp)), default=None)
        self._publish(Snapshot(before.version + 1, kept + folders, latest, before.loads))
