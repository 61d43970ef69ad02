"""Files of the library's own formats, written and read by tasks in a shared folder.

Spark's writers cannot produce archives or packed arrays, so tasks write them
through Arrow's filesystem layer, which opens local, HDFS and object-store
URIs. Every attempt of a task writes under a name of its own and reports the
finished file in a row; only the rows of successful attempts reach the written
manifest, so files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The filesystem and path of a Hadoop-style URI (`file:/x`, `hdfs://host/x`) or a plain path."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A URI that no other task attempt uses."""
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def commit(files: DataFrame, folder: str) -> DataFrame:
    """Run the writing tasks once and return the manifest of the files they finished."""
    files.write.parquet(f"{folder}/manifest")
    return files.sparkSession.read.schema(files.schema).parquet(f"{folder}/manifest")
