"""Dimension loads: exported seeds to typed warehouse tables, and publisher documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recruitflow import schemas as S
from recruitflow.operators import dimensions as D
from recruitflow.session import work_dir
from recruitflow.sources.documents import DocumentCollection
from recruitflow.sources.tables import TableSet, store


def load_dimension(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Writes a dimension export, its date-time text parsed into UTC timestamps, as a warehouse table; returns that table."""
    typed = D.type_dimension(TableSet(spark, base).dimension(name), name)
    return store(typed, work_dir(spark, f"{name}-dimension"))


def read_dimension_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads a headered seed CSV of a dimension with its declared schema, then types it.

    Quotes are escaped by doubling, so JSON text with quotes and commas stays one field.
    """
    raw = (spark.read.schema(S.DIMENSION_RAW[name]).option("header", True)
           .option("escape", '"').option("multiLine", False).csv(path))
    return D.type_dimension(raw, name)


def save_table(df: DataFrame, path: str) -> None:
    """Writes a typed table to the warehouse, replacing its previous contents."""
    df.write.mode("overwrite").parquet(path)


def load_campaign_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The campaign export as a typed table."""
    return load_dimension(spark, base, "campaign")


def load_publisher_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The publisher export as a typed table."""
    return load_dimension(spark, base, "publisher")


def load_company_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The company export as a typed table."""
    return load_dimension(spark, base, "company")


def load_job_group_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The job group export as a typed table."""
    return load_dimension(spark, base, "job_group")


def publisher_documents(spark: SparkSession, base: str) -> DataFrame:
    """Appends each publisher, with parsed countries and data-sharing settings, to a document collection; returns what it holds."""
    documents = D.publisher_documents(TableSet(spark, base).publisher())
    collection = DocumentCollection(work_dir(spark, "publisher-documents"))
    collection.append(documents)
    return collection.read(spark, documents.schema)


def publisher_countries(spark: SparkSession, base: str) -> DataFrame:
    """Publishers per country code from the comma-separated country lists."""
    return D.publisher_countries(TableSet(spark, base).publisher())


_EXPORT_TS = """CASE
  WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
    THEN try_strptime({c}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
  WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}')
    THEN try_strptime({c}, '%m/%d/%Y %H:%M')
END AS {c}"""


def _typed_select(name: str) -> str:
    stamps = set(S.DIMENSION_DATETIME_COLUMNS[name])
    cols = [_EXPORT_TS.format(c=f.name) if f.name in stamps else f.name for f in S.DIMENSION_RAW[name].fields]
    return f"SELECT {', '.join(cols)} FROM {name}"


# DuckDB SQL stating what the dimension loads return, over views named after the tables.
LOAD_CAMPAIGN_DIMENSION_SQL = _typed_select("campaign")
LOAD_PUBLISHER_DIMENSION_SQL = _typed_select("publisher")
LOAD_COMPANY_DIMENSION_SQL = _typed_select("company")
LOAD_JOB_GROUP_DIMENSION_SQL = _typed_select("job_group")

PUBLISHER_COUNTRIES_SQL = """
WITH c AS (
  SELECT DISTINCT id, is_active, trim(unnest(string_split(countries, ','))) AS country FROM publisher
)
SELECT country, count(*) AS publishers, count(*) FILTER (WHERE is_active = 1) AS active_publishers
FROM c WHERE country <> '' GROUP BY country
"""
