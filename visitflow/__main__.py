"""Command line for the batch jobs.

    python -m visitflow hourly 2026022812 --data DIR --out ROOT [--table NAME]
    python -m visitflow hourly --resume --pings-table NAME --config-text DIR --data DIR --out ROOT
    python -m visitflow daily 20260228 --changes ROOT --data DIR --out ROOT [--table NAME]
    python -m visitflow daily 20260228 --changes ROOT --residence-text DIR --out ROOT
    python -m visitflow ingest --source ROOT --out ROOT [--table NAME] [--resume]

``hourly`` takes the period ``yyyyMMddHH`` and reads only that partition of
the pings; without a period it runs every filed hour, and with ``--resume``
every hour that no earlier run completed. Pings may come from a catalog table
and the cell config from a folder of text files; ``daily`` takes the day ``yyyyMMdd`` and reads only that day's
hourly change points. Both refuse to write over an existing output
partition unless ``--overwrite`` is given, and sync the catalog afterwards.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from visitflow.operators.residence import DEFAULT_RES_MONTH
from visitflow.plans import jobs
from visitflow.session import build_session
from visitflow.sources import tables, text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="visitflow")
    sub = parser.add_subparsers(dest="job", required=True)

    hourly = sub.add_parser("hourly", help="change points of one filed hour")
    hourly.add_argument("period", nargs="?", help="yyyyMMddHH")
    hourly.add_argument("--data", required=True, help="folder with skip_subscribers and, unless given below, pings and cell_area_lines")
    hourly.add_argument("--pings-table", help="catalog table of pings, partitioned by day_id and hour_id")
    hourly.add_argument("--config-text", help="folder of cell config text files")
    hourly.add_argument("--resume", action="store_true", help="skip complete hours and replace the others")
    hourly.add_argument("--out", required=True, help="hourly table root")
    hourly.add_argument("--table", default=None)
    hourly.add_argument("--overwrite", action="store_true")

    daily = sub.add_parser("daily", help="visits of one day")
    daily.add_argument("day", help="yyyyMMdd")
    daily.add_argument("--changes", required=True, help="hourly table root")
    source = daily.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with residence_lines")
    source.add_argument("--residence-text", help="folder of month_id= folders of home/work text files")
    daily.add_argument("--out", required=True, help="daily table root")
    daily.add_argument("--month", default=DEFAULT_RES_MONTH, help="residence snapshot month yyyyMM")
    daily.add_argument("--table", default=None)
    daily.add_argument("--overwrite", action="store_true")

    ingest = sub.add_parser("ingest", help="ingest every source partition")
    ingest.add_argument("--source", required=True, help="root of day_id=/hour_id= source folders")
    ingest.add_argument("--out", required=True, help="ping table root")
    ingest.add_argument("--format", default="orc")
    ingest.add_argument("--table", default=None)
    ingest.add_argument("--resume", action="store_true")

    args = parser.parse_args(argv)
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(f"visitflow-{args.job}")
    mode = "overwrite" if getattr(args, "overwrite", False) else "error"
    if args.job == "hourly":
        pings = (spark.table(args.pings_table).select(*tables.PING_COLUMNS) if args.pings_table
                 else tables.read_pings(spark, args.data))
        config = (text.read_config_lines(spark, args.config_text) if args.config_text
                  else tables.read_cell_area_lines(spark, args.data))
        jobs.run_hourly_job(spark, pings, config, tables.read_skip_subscribers(spark, args.data),
                            args.out, args.table, period=args.period, mode=mode, resume=args.resume)
    elif args.job == "daily":
        changes, _ = jobs.read_hourly_table(spark, args.changes)
        lines = (text.read_residence_text(spark, args.residence_text) if args.residence_text
                 else tables.read_residence_lines(spark, args.data))
        jobs.run_daily_job(spark, changes, lines, args.out,
                           args.table, day=args.day, month_id=args.month, mode=mode)
    else:
        jobs.ingest_all(spark, args.source, args.out, args.table, fmt=args.format, resume=args.resume)
    if started_here:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
