"""The document collection for nested publisher documents.

In production this is a MongoDB collection (`format("mongodb")` with the
connector on the classpath). Without it, documents are JSON lines under a
folder, which keeps nested arrays and structs and reads back with the same
declared schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass
class DocumentCollection:
    """A named collection: `fmt` "json" for a folder of JSON lines, or "mongodb"."""

    location: str
    fmt: str = "json"
    options: dict = field(default_factory=dict)

    def append(self, docs: DataFrame) -> None:
        writer = docs.write.format(self.fmt).options(**self.options).mode("append")
        if self.fmt == "json":
            writer.option("ignoreNullFields", "false").save(self.location)
        else:
            writer.save()

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        reader = spark.read.format(self.fmt).options(**self.options).schema(schema)
        return reader.load(self.location) if self.fmt == "json" else reader.load()


def mongodb_collection(uri: str, database: str, collection: str) -> DocumentCollection:
    """A MongoDB collection through the MongoDB Spark connector."""
    return DocumentCollection(location=collection, fmt="mongodb", options={
        "connection.uri": uri, "database": database, "collection": collection})
