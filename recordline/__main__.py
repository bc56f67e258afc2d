"""Command line: run one named job over a folder of tables, or a lasting job on Kafka.

    python -m recordline list
    python -m recordline run mean_income_by_state /data/tables --show 20
    python -m recordline archive broker:9092 /archive --run demo --subscriber ana
    python -m recordline analyse broker:9092 /checkpoints/live --starting latest
    python -m recordline publish /data/tables /archive --brokers broker:9092 --run demo --subscriber ana
    python -m recordline run field_rule_violations /data/tables --out /data/out/violations

Results are written as Parquet with ``--out`` (nothing is collected), or a
few rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from recordline.plans import jobs
from recordline.plans.streams import DEFAULT_SUBSCRIBER, publish_archive_and_analyse
from recordline.schema import DEFAULT_RUN_ID, ZONE_TOPICS
from recordline.session import builder
from recordline.sources.messages import kafka_stream
from recordline.streaming.live import start_live_job
from recordline.streaming.subscription import archive_subscription, group_name


def run_on_kafka(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the archiver or the live aggregates on the brokers' zone topics until stopped."""
    stream = kafka_stream(spark, args.brokers, ZONE_TOPICS, args.starting)
    root = f"{args.root.rstrip('/')}/{group_name(spark, args.run, args.subscriber)}"
    if args.cmd == "archive":
        archive_subscription(spark, stream, root, args.run, repeats_possible=False).awaitTermination()
    else:
        start_live_job(spark, stream, root, sink="console").await_all()


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="recordline")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the Parquet tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    for name, text in (("archive", "archive the zone topics for one subscriber"), ("analyse", "print the live aggregates")):
        job = sub.add_parser(name, help=text)
        job.add_argument("brokers", help="Kafka bootstrap servers, comma-separated")
        job.add_argument("root", help="folder for checkpoints and output, shared by all executors")
        job.add_argument("--starting", choices=("latest", "earliest"), default="latest", help="where a first start begins")
        job.add_argument("--run", default=DEFAULT_RUN_ID)
        job.add_argument("--subscriber", default=DEFAULT_SUBSCRIBER)
        job.add_argument("--master", default=None)
    job = sub.add_parser("publish", help="publish the pending records while the archiver and the live analysis read")
    job.add_argument("tables", help="folder holding the Parquet tables")
    job.add_argument("root", help="folder for checkpoints and output, shared by all executors")
    job.add_argument("--brokers", help="Kafka bootstrap servers, comma-separated; without them the topics are files")
    job.add_argument("--run", default=DEFAULT_RUN_ID)
    job.add_argument("--subscriber", default=DEFAULT_SUBSCRIBER)
    job.add_argument("--master", default=None)
    args = ap.parse_args(argv)

    if args.cmd == "publish":
        spark = builder("recordline-publish", args.master).getOrCreate()
        publish_archive_and_analyse(spark, args.tables, args.run, args.subscriber, args.root, args.brokers).show(truncate=False)
        return 0

    if args.cmd in ("archive", "analyse"):
        run_on_kafka(builder(f"recordline-{args.cmd}", args.master).getOrCreate(), args)
        return 0
    registry = jobs()
    if args.cmd == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    owned = SparkSession.getActiveSession() is None
    spark = builder(f"recordline-{args.job}", args.master).getOrCreate()
    df = registry[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
