"""Command line for running the jobs with spark-submit or python -m.

    spark-submit recruitflow/cli.py run hourly_fact --tables /data/tables --out /data/out/hourly_fact
    spark-submit recruitflow/cli.py refresh --tables /data/tables --fact /warehouse/events
    spark-submit recruitflow/cli.py ingest --tables /data/tables --out /data/ingest
    spark-submit recruitflow/cli.py fact-stream --events /data/ingest/tracking --tables /data/tables --out /data/fact

`run` executes any job in recruitflow.plans that takes (spark, tables) and
writes its result as Parquet to a new folder; `refresh` runs refresh cycles against a stored
fact until one appends nothing; `ingest` streams the stored topic copy, or a
Kafka topic when --kafka-servers is given, into an event table; `fact-stream`
keeps hourly partials current from an event table folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from recruitflow.session import ensure_checkpoint_dir, recommended_conf

PLAN_MODULES = ("rollups", "reports", "scans", "dimensions", "messages", "refresh", "replay", "streams", "journeys", "audiences", "billing", "recommendations")


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"recruitflow.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}")


def session(shuffle_partitions: int, ui: bool = False) -> SparkSession:
    builder = SparkSession.builder.appName("recruitflow").config("spark.ui.enabled", str(ui).lower())
    for k, v in recommended_conf(shuffle_partitions).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recruitflow")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    refresh = sub.add_parser("refresh", help="run refresh cycles until nothing is new")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--fact", required=True)
    ingest = sub.add_parser("ingest", help="stream the topic into an event table")
    ingest.add_argument("--tables")
    ingest.add_argument("--out", required=True)
    ingest.add_argument("--kafka-servers")
    ingest.add_argument("--topic", default="Recruit")
    ingest.add_argument("--dedup-delay")
    ingest.add_argument("--continuous", action="store_true", help="keep running with a 5 second trigger")
    fact = sub.add_parser("fact-stream", help="stream an event table into appended hourly partials")
    fact.add_argument("--events", required=True, help="folder of the event table's Parquet files")
    fact.add_argument("--tables", required=True, help="folder holding the job table")
    fact.add_argument("--out", required=True)
    fact.add_argument("--continuous", action="store_true", help="keep running with a 5 second trigger")
    args = parser.parse_args(argv)
    spark = session(args.shuffle_partitions, args.ui)

    if args.command == "run":
        find_job(args.job)(spark, args.tables).write.parquet(args.out)
    elif args.command == "refresh":
        from recruitflow.plans.refresh import run_until_idle
        from recruitflow.sources.fact_table import FactTable
        from recruitflow.sources.tables import TableSet
        t = TableSet(spark, args.tables)
        cycles = run_until_idle(t.tracking(), t.job(), FactTable(spark, args.fact))
        print(f"appending cycles: {cycles}")
    elif args.command == "fact-stream":
        from recruitflow.sources.tables import TableSet
        from recruitflow.streaming import fact_stream as FS
        from recruitflow.streaming import ingest as ING
        from recruitflow.streaming.sources import parquet_stream
        trigger = {"processingTime": "5 seconds"} if args.continuous else None
        job = TableSet(spark, args.tables).job
        FS.start_fact_stream(parquet_stream(spark, args.events, ING.STORED), job, f"{args.out}/fact",
                             f"{args.out}/_checkpoints/fact", trigger=trigger).awaitTermination()
    else:
        from recruitflow.streaming import ingest as ING
        from recruitflow.streaming.sources import kafka_topic, topic_dump_stream
        topic = (kafka_topic(spark, args.kafka_servers, args.topic) if args.kafka_servers
                 else topic_dump_stream(spark, args.tables))
        trigger = {"processingTime": "5 seconds"} if args.continuous else None
        ING.start_ingest(topic, ING.IngestTables.under(args.out), args.dedup_delay, trigger).awaitTermination()


if __name__ == "__main__":
    main()
