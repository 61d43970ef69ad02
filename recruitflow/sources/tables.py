"""Named tables stored as Parquet under one base folder (or any Spark format).

`TableSet(spark, base)` reads `<base>/<name>.parquet` with a declared schema, so
scans never infer types and Catalyst can prune columns and push filters into
the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recruitflow import schemas as S


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table, or no rows while nothing exists under `path`; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Writes a new Parquet table and returns it as stored."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass
class TableSet:
    """A folder of named tables, one Parquet file or folder per table."""

    spark: SparkSession
    base: str
    fmt: str = "parquet"
    suffix: str = ".parquet"
    options: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}{self.suffix}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def tracking(self) -> DataFrame:
        return self.read("tracking", S.TRACKING)

    def wire_messages(self) -> DataFrame:
        return self.read("wire_messages", S.TOPIC)

    def job(self) -> DataFrame:
        return self.read("job", S.JOB)

    def fact_partials(self) -> DataFrame:
        return self.read("fact_partials", S.FACT)

    def dimension(self, name: str) -> DataFrame:
        """A dimension export as stored (date-times still text)."""
        return self.read(name, S.DIMENSION_RAW[name])

    def publisher(self) -> DataFrame:
        return self.dimension("publisher")

    def company(self) -> DataFrame:
        return self.dimension("company")

    def campaign(self) -> DataFrame:
        return self.dimension("campaign")

    def job_group(self) -> DataFrame:
        return self.dimension("job_group")


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a Parquet path, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
