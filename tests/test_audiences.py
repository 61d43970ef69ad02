from pyspark.sql import functions as F

from recruitflow.plans import audiences
from tests.compare import assert_matches_sql, duck, spark_rows

EXACT_REACH_SQL = """
WITH r AS (
  SELECT DISTINCT coalesce(publisher_id, 0) AS p, uid, CAST(DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER) AS DATE) AS d
  FROM tracking WHERE ts IS NOT NULL AND uid <> ''
)
SELECT p, CAST(d + CAST(n AS INTEGER) AS DATE), count(DISTINCT uid) FROM r, range(7) t(n)
WHERE d + CAST(n AS INTEGER) <= (SELECT max(d) FROM r) GROUP BY ALL
"""


def test_drilldown_matches_sql_and_adds_up(spark, sf_dir):
    report = audiences.drilldown_report(spark, sf_dir)
    assert_matches_sql(report, audiences.DRILLDOWN_REPORT_SQL, sf_dir, "drilldown_report")
    sums = report.groupBy("level", F.col("dates").isNull()).agg(F.sum("clicks").alias("c"), F.sum("spend").alias("s")).collect()
    assert len(sums) == 8 and len({(r.c, r.s) for r in sums}) == 1


def test_tasks_that_make_all_levels_get_few_counts(spark, sf_dir, monkeypatch):
    stored, store = [], audiences.store
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    monkeypatch.setattr(audiences, "store", lambda rows, path: stored.append((rows, spark.conf.get(size))) or store(rows, path))
    audiences.drilldown_report(spark, sf_dir)
    [(rows, used)] = stored
    below = rows._jdf.queryExecution().executedPlan().toString().partition("Expand")[2]
    assert "REBALANCE_PARTITIONS" in below.partition("HashAggregate")[0]
    assert used == audiences.COUNTS_PER_TASK and spark.conf.get(size) == before


def test_reach_within_error(spark, sf_dir):
    found = {(p, d): n for p, d, n in spark_rows(audiences.publisher_reach(spark, sf_dir))}
    exact = {(p, d): n for p, d, n in duck(sf_dir).execute(EXACT_REACH_SQL).fetchall()}
    assert set(found) == set(exact)
    errors = [abs(found[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.05 and sum(errors) / len(errors) <= 0.02


def test_later_loads_add_to_the_summaries(spark):
    rows = spark.createDataFrame([(1, f"2024-03-0{d} 10:00:00", f"visitor {v}") for d in (1, 2) for v in range(100 * d)], "publisher_id long, ts string, uid string").withColumn("ts", F.to_timestamp("ts"))
    loads = [audiences.reach_summaries(rows.where(F.xxhash64("uid") % 2 == part)) for part in (0, 1, -1)]
    found = audiences.reach(loads[0].union(loads[1]).union(loads[2]), days=2)
    assert sorted((r.dates.day, round(r.visitors / 100)) for r in found.collect()) == [(1, 1), (2, 2)]


def test_no_events(spark, scratch_dir, sf_dir):
    for name in ("tracking", "job"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert audiences.drilldown_report(spark, scratch_dir).count() == 0
    assert audiences.publisher_reach(spark, scratch_dir).count() == 0
