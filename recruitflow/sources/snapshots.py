"""Numbered snapshots, by which a table's contents change in one step.

A snapshot is a small JSON file under `<path>/_snapshots` that says what the table
holds. It appears in one atomic rename that fails when another writer took the
number first, so the table needs a file system with atomic renames (HDFS or local, not a plain object store).
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class ChangedMeanwhile(RuntimeError):
    """Another writer published first."""


class Snapshots:
    """The snapshots of the table under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def names(self, folder: str) -> list[str]:
        """The entries of a folder of the table; none while it does not exist."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}" if folder else self.path)
        store = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in store.listStatus(path)] if store.exists(path) else []

    def latest(self) -> tuple[int, dict]:
        """Number and contents of the latest snapshot; 0 and nothing before the first."""
        versions = [int(n) for n in self.names("_snapshots") if n.isdigit()]
        if not versions:
            return 0, {}
        text = self.spark.read.text(f"{self.path}/_snapshots/{max(versions):012d}", wholetext=True).first()[0]
        return max(versions), json.loads(text)

    def publish(self, version: int, contents: dict) -> None:
        """Make `contents` the table's; raises `ChangedMeanwhile` if snapshot `version` is there already."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        folder = f"{self.path}/_snapshots"
        draft, final = (jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}") for name in (f".{uuid.uuid4().hex}", f"{version:012d}"))
        out = draft.getFileSystem(conf).create(draft)
        out.write(bytearray(json.dumps(contents).encode()))
        out.close()
        never_overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.getFileSystem(conf).makeQualified(draft).toUri(), conf).rename(draft, final, never_overwrite)
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
                raise ChangedMeanwhile(self.path) from e
            raise
