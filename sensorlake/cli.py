"""Command line entry point for the jobs, for use with spark-submit.

    spark-submit --py-files sensorlake.zip -m sensorlake.cli <command> [options]
    python -m sensorlake.cli <command> [options]

Commands:

    load-registry   --registry PATH --lake PATH
    ingest          --data PATH --lake PATH
    publish         --lake PATH
    end-to-end      --registry PATH --data PATH --lake PATH
    ingest-day      --data PATH --lake PATH --day YYYY-MM-DD
    reprocess-day   --data PATH --lake PATH --day YYYY-MM-DD
    refresh-day     --data PATH --lake PATH --day YYYY-MM-DD   (ingest-day, then both reports)
    compact         --lake PATH --day YYYY-MM-DD               (the latest arrival date)
    erase-customer  --lake PATH --customer NAME
    clean-up        --lake PATH [--keep 2]
    stream          --data PATH --lake PATH --checkpoint PATH [--publish] [--trigger "1 minute"]

The last two print the paths that are left to remove, one a line.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (including ``spark.checkpoint.dir``) are those given to spark-submit.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sensorlake.plans import incremental, jobs, upkeep
from sensorlake.settings import LakeSettings
from sensorlake.sources.landing import read_landing_readings


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sensorlake", description="Sensor telemetry lake jobs")
    sub = p.add_subparsers(dest="command", required=True)

    def command(name: str, *need: str) -> argparse.ArgumentParser:
        c = sub.add_parser(name)
        c.add_argument("--lake", required=True, help="folder holding the lake tables")
        c.add_argument("--format", default="parquet", help="format of table files: parquet or orc")
        c.add_argument("--zone", default="UTC", help="time zone of event dates and months")
        c.add_argument("--max-lateness-days", type=int, default=1)
        for opt in need:
            c.add_argument(f"--{opt}", required=True)
        return c

    command("load-registry", "registry")
    command("ingest", "data")
    command("publish")
    command("end-to-end", "registry", "data")
    command("ingest-day", "data", "day")
    command("reprocess-day", "data", "day")
    command("refresh-day", "data", "day")
    command("compact", "day")
    command("erase-customer", "customer")
    command("clean-up").add_argument("--keep", type=int, default=2, help="versions that stay of each table")
    stream = command("stream", "data", "checkpoint")
    stream.add_argument("--publish", action="store_true", help="keep both reports current")
    stream.add_argument("--trigger", default=None, help="processing-time trigger; default: process what is there")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    settings = LakeSettings(lake_path=args.lake, table_format=args.format, zone=args.zone,
                            max_lateness_days=args.max_lateness_days)
    if args.command == "load-registry":
        jobs.load_device_registry(spark, args.registry, settings)
    elif args.command == "ingest":
        jobs.ingest_readings(spark, args.data, settings)
    elif args.command == "publish":
        jobs.publish_sensor_averages(spark, settings)
    elif args.command == "end-to-end":
        jobs.telemetry_end_to_end(spark, args.registry, args.data, settings)
    elif args.command == "compact":
        upkeep.compact_closed_dates(spark, dt.date.fromisoformat(args.day), settings)
    elif args.command == "erase-customer":
        print(*upkeep.erase_customer(spark, args.customer, settings), sep="\n")
    elif args.command == "clean-up":
        print(*upkeep.clean_up_tables(spark, settings, args.keep), sep="\n")
    elif args.command in ("ingest-day", "reprocess-day", "refresh-day"):
        day = dt.date.fromisoformat(args.day)
        rows = read_landing_readings(spark, args.data).filter(F.col("received") == F.lit(day))
        if args.command == "ingest-day":
            incremental.ingest_arrival_day(spark, rows, day, settings)
        elif args.command == "refresh-day":
            incremental.refresh_arrival_days(spark, rows, [day], settings)
        else:
            incremental.reprocess_arrival_day(spark, rows, day, settings)
    elif args.command == "stream":
        from sensorlake.streaming.ingest import start_cleanse_stream

        query = start_cleanse_stream(spark, args.data, settings, args.checkpoint, publish_reports=args.publish,
                                     available_now=args.trigger is None, processing_time=args.trigger)
        query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sensorlake-{args.command}").getOrCreate()
    run(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
