import os

from recruitflow import cli
from recruitflow.sources.fact_table import FactTable


def test_run_writes_a_job_result(spark, scratch_dir):
    base = f"{scratch_dir}/top"
    cli.main(["--shuffle-partitions", "8", "run", "top_jobs_by_clicks", "--tables", _tables(), "--out", base])
    assert spark.read.parquet(base).count() == 10


def test_refresh_runs_until_idle(spark, scratch_dir, capsys):
    fact = f"{scratch_dir}/fact"
    cli.main(["--shuffle-partitions", "8", "refresh", "--tables", _tables("0.001"), "--fact", fact])
    assert "appending cycles: 1" in capsys.readouterr().out
    assert FactTable(spark, fact).read().count() > 0


def _tables(sf="0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")
