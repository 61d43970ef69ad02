"""Dated versions of a table's rows, kept from successive exports.

A version lasts from the export where its row first looked that way to the next one where the
row is gone or differs. Versions that have ended are only ever added to; each export
writes the versions that it ends and the current ones, and publishes both in one step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recruitflow.functions.timeparts import from_micros, mark_literal
from recruitflow.sources.snapshots import Snapshots


class HistoryTable:
    """The versions of rows with `schema`, told apart by `key`, under `path`."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = "id"):
        self.spark, self.schema, self.key = spark, schema, key
        self.snapshots = Snapshots(spark, path)
        self.versions = T.StructType([*schema.fields, T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())])

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.versions)
        return self.spark.read.schema(self.versions).parquet(*(f"{self.snapshots.path}/{f}" for f in folders))

    def exports(self) -> list[dt.datetime]:
        """The times of the exports applied so far."""
        return [from_micros(t) for t in self.snapshots.latest()[1].get("exports", [])]

    def read(self) -> DataFrame:
        """All versions; `valid_to` is null for current ones."""
        about = self.snapshots.latest()[1]
        return self._read([*about.get("ended", []), *about.get("current", [])])

    def apply(self, export: DataFrame, at: dt.datetime) -> None:
        """Take in the export made at `at`. One that was applied already changes nothing; an older one is refused.

        Raises `ChangedMeanwhile`, leaving the table as it is, if another export was published first.
        """
        number, about = self.snapshots.latest()
        applied, time = about.get("exports", []), round(at.timestamp() * 1_000_000)
        if time in applied:
            return
        if applied and time < applied[-1]:
            raise ValueError(f"{at} is before the latest export")
        names = self.schema.names
        old = self._read(about.get("current", [])).select(F.col(self.key), F.struct("*").alias("old"))
        new = export.select(F.col(self.key), F.struct(*names).alias("new"))
        same = reduce(Column.__and__, (F.col(f"old.{n}").eqNullSafe(F.col(f"new.{n}")) for n in names))
        version = lambda row, since, until: F.struct(*(F.col(f"{row}.{n}").alias(n) for n in names), since.alias("valid_from"), until.cast("timestamp").alias("valid_to"))
        ended = version("old", F.col("old.valid_from"), mark_literal(at))
        kept, begun = version("old", F.col("old.valid_from"), F.lit(None)), version("new", mark_literal(at), F.lit(None))
        found = F.when(F.col("old").isNotNull() & F.col("new").isNotNull() & same, F.array(kept)).otherwise(
            F.filter(F.array(F.when(F.col("old").isNotNull(), ended), F.when(F.col("new").isNotNull(), begun)), lambda v: v.isNotNull()))
        rows = old.join(new, self.key, "full").select(F.inline(found)).withColumn("ended", F.col("valid_to").isNotNull())
        folder = f"export={uuid.uuid4().hex}"
        rows.write.partitionBy("ended").parquet(f"{self.snapshots.path}/{folder}")
        written = {name: [f"{folder}/ended={name}"] for name in ("true", "false") if f"ended={name}" in self.snapshots.names(folder)}
        self.snapshots.publish(number + 1, {"ended": [*about.get("ended", []), *written.get("true", [])], "current": written.get("false", []), "exports": [*applied, time]})
