"""Option building for the production connectors, which are not on this classpath."""

from recruitflow.sources.warehouse import JdbcWarehouse, fact_mark_query


def test_jdbc_reads_whole_tables_in_parallel_ranges():
    wh = JdbcWarehouse("jdbc:mysql://warehouse:3306/data_warehouse", {"user": "etl"})
    opts = wh.table_options("job", "id", 1, 1_000_000, 32)
    assert opts["dbtable"] == "job" and opts["partitionColumn"] == "id"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("1", "1000000", "32")
    assert opts["user"] == "etl" and opts["fetchsize"] == "10000"


def test_jdbc_mark_is_computed_by_the_database():
    wh = JdbcWarehouse("jdbc:mysql://warehouse:3306/data_warehouse")
    opts = wh.query_options(fact_mark_query())
    assert opts["query"] == "SELECT max(lastest_update_time) AS mark FROM events"
    assert "dbtable" not in opts
