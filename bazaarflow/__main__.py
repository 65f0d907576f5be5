"""Command line: run one job over a folder of raw exports.

    spark-submit --py-files bazaarflow.zip -m bazaarflow daily --raw-dir s3://bucket/exports --database retail
    python -m bazaarflow run top_categories --raw-dir /data/exports --show 10

``refresh`` rebuilds the twelve tables, ``daily`` is the scheduled run (refresh plus the
seven stored reports), ``merge-updates`` merges the daily order update files, and
``run NAME`` runs any job of ``bazaarflow.jobs`` by name and prints or stores its result.  With
``--database``, the seven reports read the gold tables stored there.
"""

from __future__ import annotations

import argparse
import sys

from bazaarflow.jobs import analytics, csv_exports, layers, lifetime_value, pipeline, recommendations, report_history, reports, stored_reports, streams, updates
from bazaarflow.session import build_session
from bazaarflow.sources.exports import FORMAT_SETTING

JOB_MODULES = (layers, reports, analytics, pipeline, updates, streams, stored_reports, report_history, csv_exports, recommendations, lifetime_value)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bazaarflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=["refresh", "daily", "merge-updates", "run"])
    parser.add_argument("name", nargs="?", help="job name for 'run'")
    parser.add_argument("--raw-dir", required=True, help="folder holding the raw exports")
    parser.add_argument("--database", default=None, help="pipeline namespace (default: one per raw folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the exports")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print for 'run'")
    parser.add_argument("--output", default=None, help="store the result of 'run' as this table")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"bazaarflow-{args.command}")
    spark.conf.set(FORMAT_SETTING, args.format)
    if args.command == "refresh":
        result = pipeline.full_refresh(spark, args.raw_dir, args.database)
    elif args.command == "daily":
        result = pipeline.daily_refresh_and_reports(spark, args.raw_dir, args.database)
    elif args.command == "merge-updates":
        result = updates.gold_refresh_after_updates(spark, args.raw_dir, args.database)
    else:
        if not args.name:
            parser.error("'run' needs a job name")
        if args.database and args.name in pipeline.REPORTS:
            result = stored_reports.stored_report(spark, args.name, args.database)
        else:
            result = find_job(args.name)(spark, args.raw_dir)
        if args.output:
            from bazaarflow.jobs.context import default_database
            from bazaarflow.sources.tables import save_table

            result = save_table(result, args.output, args.database or default_database(args.raw_dir))
    result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
