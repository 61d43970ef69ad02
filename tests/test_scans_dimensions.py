import json

import pytest

from recruitflow.plans import dimensions, scans
from recruitflow.schemas import CAMPAIGN_RAW
from tests.compare import assert_matches_sql, duck

CASES = [
    ("scan_tracking", scans.scan_tracking, scans.SCAN_TRACKING_SQL),
    ("scan_job_table", scans.scan_job_table, scans.SCAN_JOB_TABLE_SQL),
    ("job_dimension", scans.job_dimension, scans.JOB_DIMENSION_SQL),
    ("job_group_ids", scans.job_group_ids, scans.JOB_GROUP_IDS_SQL),
    ("distinct_publishers", scans.distinct_publishers, scans.DISTINCT_PUBLISHERS_SQL),
    ("incremental_scan", scans.incremental_scan, scans.INCREMENTAL_SCAN_SQL),
    ("batch_stamp", scans.batch_stamp, scans.BATCH_STAMP_SQL),
    ("source_high_water_mark", scans.source_high_water_mark, scans.SOURCE_HIGH_WATER_MARK_SQL),
    ("sink_high_water_mark", scans.sink_high_water_mark, scans.SINK_HIGH_WATER_MARK_SQL),
    ("count_new_events", scans.count_new_events, scans.COUNT_NEW_EVENTS_SQL),
    ("load_campaign_dimension", dimensions.load_campaign_dimension, dimensions.LOAD_CAMPAIGN_DIMENSION_SQL),
    ("load_publisher_dimension", dimensions.load_publisher_dimension, dimensions.LOAD_PUBLISHER_DIMENSION_SQL),
    ("load_company_dimension", dimensions.load_company_dimension, dimensions.LOAD_COMPANY_DIMENSION_SQL),
    ("load_job_group_dimension", dimensions.load_job_group_dimension, dimensions.LOAD_JOB_GROUP_DIMENSION_SQL),
    ("publisher_countries", dimensions.publisher_countries, dimensions.PUBLISHER_COUNTRIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, sf_dir, name, job, sql):
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir, name)


def test_publisher_documents_match_python_parsing(spark, sf_dir):
    got = {r["publisher_id"]: r for r in dimensions.publisher_documents(spark, sf_dir).collect()}
    rows = duck(sf_dir).execute("SELECT id, publisher_name, countries, data_sharing FROM publisher").fetchall()
    assert len(got) == len(rows)
    for pid, name, countries, sharing in rows:
        doc = got[pid]
        assert doc["publisher_name"] == name
        expected_countries = None if countries is None else [p.strip() for p in countries.split(",") if p.strip()]
        assert doc["countries"] == expected_countries
        try:
            parsed = json.loads(sharing) if sharing is not None else None
        except ValueError:
            parsed = None
        if parsed is None:
            assert doc["data_sharing"] is None
        else:
            assert [(d["field"], d["enabled"]) for d in doc["data_sharing"]] == \
                [(p.get("field"), p.get("enabled")) for p in parsed]


def test_seed_csv_with_quoted_json_and_mixed_times(spark, scratch_dir):
    # Made-up seed rows for the test: quoted JSON, a month-first time, a time fragment, a big budget.
    path = f"{scratch_dir}/campaign.csv"
    header = ",".join(f.name for f in CAMPAIGN_RAW.fields)
    line = ('7,alice,3/1/2024 10:00,bob,42:14.4,1,Spring hiring,3000000000,USD,'
            '2024-03-01 00:00:00.25,2024-03-31 23:59:59,,1,0,daily,5,3,100,,1.5,2,'
            '"{""name"": ""ats, one"", ""k"": 1}"')
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + line + "\n")
    row = dimensions.read_dimension_csv(spark, path, "campaign").collect()[0]
    assert row["budget_total"] == 3000000000
    assert str(row["created_date"]) == "2024-03-01 10:00:00"
    assert row["last_modified_date"] is None
    assert str(row["start_date"]) == "2024-03-01 00:00:00.250000"
    assert row["ats_data"] == '{"name": "ats, one", "k": 1}'


def test_documents_round_trip_through_the_collection(spark, sf_dir, scratch_dir):
    from recruitflow.operators.dimensions import DATA_SHARING
    from recruitflow.sources.documents import DocumentCollection
    from pyspark.sql import types as T
    docs = dimensions.publisher_documents(spark, sf_dir)
    collection = DocumentCollection(f"{scratch_dir}/publishers")
    collection.append(docs)
    schema = T.StructType([
        T.StructField("publisher_id", T.LongType()), T.StructField("publisher_name", T.StringType()),
        T.StructField("time_zone", T.StringType()), T.StructField("min_bid", T.DoubleType()),
        T.StructField("max_bid", T.DoubleType()), T.StructField("countries", T.ArrayType(T.StringType())),
        T.StructField("data_sharing", DATA_SHARING)])
    back = collection.read(spark, schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, docs.collect()))


def test_typed_dimension_saved_and_read_back(spark, sf_dir, scratch_dir):
    from recruitflow.schemas import typed_dimension
    typed = dimensions.load_campaign_dimension(spark, sf_dir)
    assert [(f.name, f.dataType) for f in typed.schema.fields] == \
        [(f.name, f.dataType) for f in typed_dimension("campaign").fields]
    dimensions.save_table(typed, f"{scratch_dir}/campaign")
    back = spark.read.schema(typed_dimension("campaign")).parquet(f"{scratch_dir}/campaign")
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0
