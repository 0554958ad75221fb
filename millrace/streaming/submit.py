"""Start a streaming job with spark-submit.

``clean`` turns raw change records into clean event messages; ``lake`` lands clean messages
as Parquet. Topics are Kafka topics when ``--servers`` is given, folders of records if not.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from millrace.session import apply_scale_settings
from millrace.sources.topics import Topic
from millrace.streaming import jobs


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=["clean", "lake"])
    parser.add_argument("source", help="topic to read")
    parser.add_argument("target", help="topic (clean) or lake folder (lake) to write")
    parser.add_argument("--checkpoint", required=True, help="folder that keeps the job's progress")
    parser.add_argument("--quarantine", help="folder for rejected records (clean)")
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--every", help='time between micro-batches, such as "30 seconds"')
    parser.add_argument("--drain", action="store_true", help="process what there is, then stop")
    return parser.parse_args(argv)


def topic(place: str, servers: str | None) -> Topic:
    if servers:
        return Topic(place, kafka={"kafka.bootstrap.servers": servers})
    return Topic(place.rstrip("/").rsplit("/", 1)[-1], folder=place)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job until it is drained, stopped or failed."""
    source, when = topic(args.source, args.servers), {"available_now": args.drain, "every": args.every}
    if args.job == "clean":
        target = topic(args.target, args.servers)
        queries = jobs.start_cdc_to_clean(spark, source, target, args.checkpoint, args.quarantine, **when)
    else:
        queries = [jobs.start_clean_to_lake(spark, source, args.target, args.checkpoint, **when)]
    if args.drain:
        jobs.await_all(queries)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    chosen = arguments()
    session = SparkSession.builder.appName(f"millrace {chosen.job}").getOrCreate()
    apply_scale_settings(session)
    run(session, chosen)
