"""Warehouse access over JDBC.

The production warehouse is a relational database reached through Spark's JDBC
source. These helpers build the reader and writer with partitioned reads, fetch
and batch sizes, and push aggregates into the database with the `query` option,
so only one-row results cross the wire when the jobs ask for a high-water mark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcWarehouse:
    """Connection settings of a JDBC warehouse."""

    url: str
    properties: dict = field(default_factory=dict)
    fetch_size: int = 10000
    batch_size: int = 10000

    def table_options(self, table: str, partition_column: str | None = None,
                      lower_bound: int | None = None, upper_bound: int | None = None,
                      num_partitions: int | None = None) -> dict[str, str]:
        """Reader options for a whole table, split into ranges of `partition_column` when given."""
        options = {"url": self.url, "fetchsize": str(self.fetch_size), "dbtable": table, **self.properties}
        if partition_column is not None:
            options.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                            "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
        return options

    def query_options(self, sql: str) -> dict[str, str]:
        """Reader options that run `sql` inside the database."""
        return {"url": self.url, "fetchsize": str(self.fetch_size), "query": sql, **self.properties}

    def read_table(self, spark: SparkSession, table: str, partition_column: str | None = None,
                   lower_bound: int | None = None, upper_bound: int | None = None,
                   num_partitions: int | None = None) -> DataFrame:
        """Reads a whole table, in parallel ranges of `partition_column` when given."""
        options = self.table_options(table, partition_column, lower_bound, upper_bound, num_partitions)
        return spark.read.format("jdbc").options(**options).load()

    def read_query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Runs `sql` inside the database and reads its result."""
        return spark.read.format("jdbc").options(**self.query_options(sql)).load()

    def read_fact_mark(self, spark: SparkSession, table: str = "events") -> DataFrame:
        """The fact's latest load stamp, computed by the database; one row crosses the wire."""
        return self.read_query(spark, fact_mark_query(table))

    def append(self, df: DataFrame, table: str) -> None:
        """Appends rows to a table (each partition commits on its own)."""
        (df.write.format("jdbc").option("url", self.url).option("dbtable", table)
         .option("batchsize", self.batch_size).options(**self.properties)
         .mode("append").save())


def fact_mark_query(table: str = "events", stamp: str = "lastest_update_time") -> str:
    """SQL the warehouse runs to return only the fact's latest load stamp."""
    return f"SELECT max({stamp}) AS mark FROM {table}"
