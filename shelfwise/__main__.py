"""Command line for the daily jobs.

    python -m shelfwise daily --root TABLES --out OUT --run-date 2024-12-31
    python -m shelfwise gate --landing BASE --out OUT --run-date 2024-12-31
    python -m shelfwise export --root TABLES --out BASE/landing/daily --as-of 2024-12-31

On a cluster, ship the package with ``--py-files`` and submit this file:
``spark-submit --py-files shelfwise.zip shelfwise/__main__.py daily ...``.

``daily`` builds and publishes the weekly fact and its dimensions from the
Parquet tables. ``gate`` lists the landing area under BASE and, when every
extract of the day has landed, builds the fact from those CSV extracts;
otherwise it prints the alert and exits with status 1. ``export`` writes the
dated CSV extracts of the five tables.
"""

from __future__ import annotations

import argparse
import json
import sys

from shelfwise.plans import publishing
from shelfwise.session import build_session
from shelfwise.sources import landing


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="build and publish the weekly fact")
    daily.add_argument("--root", required=True)
    daily.add_argument("--out", required=True)
    daily.add_argument("--run-date", required=True)
    gate = sub.add_parser("gate", help="check the landing area and build from the extracts")
    gate.add_argument("--landing", required=True)
    gate.add_argument("--out", required=True)
    gate.add_argument("--run-date", required=True)
    export = sub.add_parser("export", help="write the dated CSV extracts")
    export.add_argument("--root", required=True)
    export.add_argument("--out", required=True)
    export.add_argument("--as-of", required=True)
    export.add_argument("--pieces", action="store_true", help="write each extract in parallel pieces")
    args = parser.parse_args(argv)

    spark = build_session(f"shelfwise-{args.command}")
    if args.command == "daily":
        publishing.daily_weekly_fact(spark, args.root, args.run_date, args.out).count()
        return 0
    if args.command == "export":
        publishing.snapshot_export(spark, args.root, args.as_of, args.out,
                                   single_file=not args.pieces).show(truncate=False)
        return 0
    readiness = landing.feed_readiness(landing.file_manifest(landing.list_files(spark, args.landing)))
    alerts: list[str] = []

    def launch(paths: str) -> None:
        publishing.run_from_extracts(spark, json.loads(paths), f"{args.out}/fact",
                                     f"{args.out}/dim", args.run_date, base=args.landing).count()

    landing.dispatch_gate(readiness, args.run_date, launch, alerts.append)
    for message in alerts:
        print(message, file=sys.stderr)
    return 1 if alerts else 0


if __name__ == "__main__":
    sys.exit(main())
