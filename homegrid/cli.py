"""Command-line entry for the scheduled whole runs.

    spark-submit --py-files homegrid.zip homegrid/cli.py hot-water --feed 's3://.../hwd/*.csv' --out s3://.../out
    python -m homegrid.cli inverter --registry registry.csv --feed 'inverter/*.csv' --out out/inverter
    python -m homegrid.cli meter --registry registry.csv --feed 'meter/*.csv' --out out/meter
    python -m homegrid.cli localize --csv 'exports/*.csv' --date-column _source.date --out out/local
    python -m homegrid.cli combine --input exports/ --out out/combined
    python -m homegrid.cli profile --input exports/ --out out/profile
    python -m homegrid.cli flatten-pages --input pages/meter/ --out out/meter_documents

Each run prints the number of rows of its main result.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from homegrid.plans import documents, exports, jobs
from homegrid.sources import sinks


def build_parser() -> argparse.ArgumentParser:
    """The argument parser: one subcommand per run or file tool."""
    parser = argparse.ArgumentParser(prog="homegrid", description="Clean and report household energy feeds.")
    runs = parser.add_subparsers(dest="run", required=True)
    hot = runs.add_parser("hot-water", help="clean the hot-water feed and write the generation coverage report")
    inv = runs.add_parser("inverter", help="clean the inverter feed and attach registry sites")
    met = runs.add_parser("meter", help="clean and enrich the meter feed and write the signal extracts")
    loc = runs.add_parser("localize", help="add a local-time column to headed CSV files")
    loc.add_argument("--csv", nargs="+", required=True, help="headed CSV files or globs")
    loc.add_argument("--date-column", required=True, help="column holding UTC date text")
    loc.add_argument("--out", required=True, help="output folder (must not exist yet)")
    comb = runs.add_parser("combine", help="union the CSV files of a folder by header name into one file")
    prof = runs.add_parser("profile", help="profile every column of every CSV file of a folder")
    flat = runs.add_parser("flatten-pages", help="flatten landed search page files into one CSV file")
    for sub, what in ((comb, "folder of CSV files"), (prof, "folder of CSV files"), (flat, "folder of page files")):
        sub.add_argument("--input", required=True, help=what)
        sub.add_argument("--out", required=True, help="output folder (must not exist yet)")
    for sub in (hot, inv, met):
        sub.add_argument("--feed", nargs="+", required=True, help="feed CSV files or globs")
        sub.add_argument("--out", required=True, help="output folder (must not exist yet)")
    for sub in (inv, met):
        sub.add_argument("--registry", nargs="+", required=True, help="registry CSV files")
    for sub in (hot, inv):
        sub.add_argument("--partitioned", action="store_true", help="write partitioned tables instead of single files")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand; ``spark`` defaults to the active or a new session."""
    args = build_parser().parse_args(argv)
    session = spark or SparkSession.builder.appName(f"homegrid-{args.run}").getOrCreate()
    if args.run == "hot-water":
        result = jobs.hot_water_coverage_job(session, args.feed, args.out, single_file=not args.partitioned)
    elif args.run == "inverter":
        result = jobs.inverter_site_job(session, args.registry, args.feed, args.out, single_file=not args.partitioned)
    elif args.run == "meter":
        result = jobs.meter_extracts_job(session, args.feed, args.registry, args.out)
    elif args.run == "localize":
        result = jobs.localize_csv_job(session, args.csv, args.out, args.date_column)
    elif args.run == "combine":
        result = exports.combine_csv_folder(session, args.input, args.out)
    elif args.run == "profile":
        result = exports.profile_csv_folder(session, args.input)
        sinks.sink_csv(result, args.out)
    else:
        result = documents.pages_to_table_files(session, args.input, args.out)
    print(f"{args.run}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
