"""Typing dimension exports and reshaping publishers into nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recruitflow.functions.timeparts import parse_export_datetime
from recruitflow.functions.wire import is_one_value
from recruitflow.schemas import DIMENSION_DATETIME_COLUMNS

DATA_SHARING = T.ArrayType(T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
]))


def type_dimension(raw: DataFrame, name: str) -> DataFrame:
    """Parses a dimension's date-time text columns; every other column is kept as stored."""
    stamps = set(DIMENSION_DATETIME_COLUMNS[name])
    return raw.select(*[
        parse_export_datetime(c).alias(c) if c in stamps else F.col(c)
        for c in raw.columns
    ])


def country_list(text) -> F.Column:
    """Comma-separated country codes as an array: parts trimmed, empty parts dropped, order kept."""
    parts = F.transform(F.split(F.col(text), ","), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != "")


def publisher_documents(publisher: DataFrame) -> DataFrame:
    """One nested document per publisher with countries and data-sharing settings parsed."""
    is_array = is_one_value("data_sharing") & F.schema_of_variant(F.try_parse_json("data_sharing")).startswith("ARRAY<")
    return publisher.select(
        F.col("id").alias("publisher_id"), "publisher_name", "time_zone", "min_bid", "max_bid",
        country_list("countries").alias("countries"),
        F.when(is_array, F.from_json(F.col("data_sharing"), DATA_SHARING)).alias("data_sharing"),
    )


def publisher_countries(publisher: DataFrame) -> DataFrame:
    """Publishers per country code, counting a code once per publisher."""
    per_pub = publisher.select(
        "id", "is_active", F.explode(F.array_distinct(country_list("countries"))).alias("country"))
    return per_pub.groupBy("country").agg(
        F.count(F.lit(1)).alias("publishers"),
        F.count_if(F.col("is_active") == 1).alias("active_publishers"),
    )
