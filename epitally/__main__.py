"""Command-line entry point for the batch jobs.

    python -m epitally cases-job INPUT OUTPUT [--no-world]
    python -m epitally deaths-job INPUT START END OUTPUT
    python -m epitally cases-range-job INPUT START END OUTPUT
    python -m epitally rates-job INPUT POPULATIONS OUTPUT
    python -m epitally refresh-cases INPUT STORE OUTPUT

INPUT is a file, folder or glob of feed files (or an archived Parquet line
table); OUTPUT is replaced by one sorted ``location<TAB>value`` file, and the
lines a job cannot use go to ``OUTPUT.quarantine`` (override with
``--quarantine``). ``refresh-cases`` writes the totals of ``cases-job``, but reads
only feed files that changed since its last run; it keeps each file's share, and
the lines it cannot use, at STORE. A rejected date range exits with status 2 before anything
is read or written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from epitally.operators import RangeRejected
from epitally.plans import jobs, shares


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epitally", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    cases = sub.add_parser("cases-job", help="cases per location in the covered period")
    cases.add_argument("input")
    cases.add_argument("output")
    cases.add_argument("--no-world", action="store_true", help="drop world lines (any case)")
    for name, helptext in (
        ("deaths-job", "deaths per location over a date range"),
        ("cases-range-job", "cases per location over a date range"),
    ):
        p = sub.add_parser(name, help=helptext)
        p.add_argument("input")
        p.add_argument("start")
        p.add_argument("end")
        p.add_argument("output")
    rates = sub.add_parser("rates-job", help="cases over all dates per million people")
    rates.add_argument("input")
    rates.add_argument("populations")
    rates.add_argument("output")
    for p in sub.choices.values():
        p.add_argument("--quarantine", default=None, help="quarantine folder")
    refresh = sub.add_parser("refresh-cases", help="cases per location, reading only changed feed files")
    refresh.add_argument("input")
    refresh.add_argument("store")
    refresh.add_argument("output")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"epitally {args.job}").getOrCreate()
    try:
        if args.job == "cases-job":
            jobs.cases_job(spark, args.input, args.output, not args.no_world, args.quarantine)
        elif args.job == "deaths-job":
            jobs.deaths_job(spark, args.input, args.start, args.end, args.output, args.quarantine)
        elif args.job == "cases-range-job":
            jobs.cases_range_job(
                spark, args.input, args.start, args.end, args.output, args.quarantine
            )
        elif args.job == "refresh-cases":
            shares.refresh_shares(spark, args.input, args.store)
            shares.publish_totals(spark, args.store, args.output)
        else:
            jobs.rates_job(spark, args.input, args.populations, args.output, args.quarantine)
    except RangeRejected as err:
        print(f"epitally: {err}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
