"""The event table in its production store.

Production keeps tracking events in Cassandra, keyed by create_time, so writing
an event twice overwrites it. These helpers read and append through the
Cassandra connector when it is on the classpath; the Parquet layout the
streaming jobs write is the stand-in used elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recruitflow import schemas as S

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def read_cassandra(spark: SparkSession, keyspace: str, table: str = "tracking") -> DataFrame:
    """The whole event table from Cassandra, in declared column order."""
    df = spark.read.format(CASSANDRA_FORMAT).options(keyspace=keyspace, table=table).load()
    return df.select(*S.TRACKING_COLUMNS)


def append_cassandra(events: DataFrame, keyspace: str, table: str = "tracking") -> None:
    """Appends events; rows with an existing create_time overwrite it (the table's key)."""
    (events.select(*S.TRACKING_COLUMNS).write.format(CASSANDRA_FORMAT)
     .options(keyspace=keyspace, table=table).mode("append").save())
