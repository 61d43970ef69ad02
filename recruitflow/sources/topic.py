"""Publishing wire messages to the topic.

Messages are unkeyed and UTF-8 encoded. With the Kafka connector on the
classpath they go to a Kafka topic; otherwise they are stored as a Parquet copy
of the topic with the same columns a Kafka read gives, which the streaming
jobs can read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_records(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages as unkeyed UTF-8 records: a binary `value` column only."""
    return messages.select(F.encode(F.col(value), "UTF-8").alias("value"))


def publish_kafka(messages: DataFrame, servers: str, topic: str, value: str = "value") -> None:
    """Writes each message to a Kafka topic with no key."""
    (as_records(messages, value).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_files(messages: DataFrame, path: str, value: str = "value") -> None:
    """Appends messages to a stored copy of the topic (a folder of Parquet files)."""
    as_records(messages, value).write.mode("append").parquet(path)
