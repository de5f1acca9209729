"""Command line for the batch and streaming jobs.

Run it with ``python -m farelane`` where PySpark finds its cluster settings,
or ship the package and submit the module file::

    spark-submit --py-files farelane.zip farelane/__main__.py backfill \
        --files s3a://bucket/raw/yellow_tripdata_2019-01.csv.gz \
                s3a://bucket/raw/yellow_tripdata_2019-02.csv.gz \
        --lake s3a://bucket/lake --quarantine s3a://bucket/quarantine \
        --color yellow --year 2019 --months 1 2 --resume

    python -m farelane query --name fhv_base_count \
        --tables s3a://bucket/tables --out s3a://bucket/reports/fhv_base_count

    python -m farelane ingest --watch s3a://bucket/arrivals \
        --sink s3a://bucket/trips --checkpoint s3a://bucket/checkpoints/ingest

    python -m farelane load-database --files 's3a://bucket/raw/yellow_tripdata_2019-*.csv.gz' \
        --url jdbc:postgresql://host/trips --driver org.postgresql.Driver \
        --user loader --password-variable TRIPS_PASSWORD \
        --table yellow_trips --quarantine s3a://bucket/quarantine
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from farelane.pipelines import database_appends, lake, warehouse
from farelane.plans import combined, fhv, green, yellow
from farelane.sources.jdbc import jdbc_properties
from farelane.sources.monthly_files import list_files
from farelane.streaming import ingest

# Table questions that can be run by name over a folder of tables.
TABLE_QUERIES = {
    "same_day_trip_count": green.same_day_trip_count_job,
    "longest_trip_day": green.longest_trip_day_job,
    "trips_by_passenger_count": green.trips_by_passenger_count_job,
    "top_tip_dropoff_zone": green.top_tip_dropoff_zone_job,
    "top_tip_dropoff_zone_by_origin": green.top_tip_dropoff_zone_by_origin_job,
    "trips_with_zones": green.trips_with_zones_job,
    "zone_pair_trip_counts": green.zone_pair_trip_counts_job,
    "unknown_zone_report": green.unknown_zone_report_job,
    "fhv_trip_count": fhv.fhv_trip_count_job,
    "fhv_base_count": fhv.fhv_base_count_job,
    "fhv_missing_location_count": fhv.fhv_missing_location_count_job,
    "fhv_bases_in_range": fhv.fhv_bases_in_range_job,
    "fhv_base_activity_span": fhv.fhv_base_activity_span_job,
    "passenger_audit_by_file": yellow.passenger_audit_by_file_job,
    "duplicate_row_audit": yellow.duplicate_row_audit_job,
    "late_row_report": yellow.late_row_report_job,
    "monthly_trip_counts_by_color": combined.monthly_trip_counts_by_color_job,
    "trip_file_coverage": combined.trip_file_coverage_job,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelane", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    backfill = sub.add_parser("backfill", help="monthly CSV files into the lake")
    backfill.add_argument("--files", nargs="+", required=True, help="files or glob patterns")
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--quarantine", required=True)
    backfill.add_argument("--color", required=True)
    backfill.add_argument("--year", type=int, required=True)
    backfill.add_argument("--months", type=int, nargs="+", required=True)
    backfill.add_argument("--resume", action="store_true")

    to_wh = sub.add_parser("lake-to-warehouse", help="append one lake month to a table")
    to_wh.add_argument("--lake", required=True)
    to_wh.add_argument("--color", required=True)
    to_wh.add_argument("--year", type=int, required=True)
    to_wh.add_argument("--month", type=int, required=True)
    to_wh.add_argument("--table", required=True)

    query = sub.add_parser("query", help="run a table question and write its result")
    query.add_argument("--name", choices=sorted(TABLE_QUERIES), required=True)
    query.add_argument("--tables", required=True, help="folder holding {table}.parquet")
    query.add_argument("--out", required=True, help="new Parquet folder for the result")

    to_db = sub.add_parser("load-database", help="append monthly files to a database table, each once")
    to_db.add_argument("--files", nargs="+", required=True, help="files or glob patterns")
    to_db.add_argument("--url", required=True, help="JDBC address of the database")
    to_db.add_argument("--table", required=True)
    to_db.add_argument("--quarantine", required=True)
    to_db.add_argument("--color", default="yellow")
    to_db.add_argument("--driver", help="class of the JDBC driver")
    to_db.add_argument("--user")
    to_db.add_argument("--password-variable", help="environment variable that holds the password")

    stream = sub.add_parser("ingest", help="append newly arrived monthly files")
    stream.add_argument("--watch", required=True)
    stream.add_argument("--sink", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--color", default="yellow")
    stream.add_argument("--files-per-batch", type=int, default=ingest.DEFAULT_FILES_PER_TRIGGER)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"farelane-{args.command}").getOrCreate()
    if args.command == "backfill":
        files = [f for pattern in args.files for f in list_files(spark, pattern)]
        result = lake.backfill_months(
            spark, files, args.lake, args.quarantine, args.color, args.year, args.months,
            resume=args.resume,
        )
        print(f"rows per month {result.rows_per_month}; skipped {result.skipped_months}")
    elif args.command == "lake-to-warehouse":
        audit = warehouse.lake_to_warehouse(spark, args.lake, args.color, args.year, args.month, args.table)
        print(f"missing before {audit.missing_before}, after {audit.missing_after}, rows {audit.rows_written}")
    elif args.command == "query":
        TABLE_QUERIES[args.name](spark, args.tables).write.parquet(args.out)
    elif args.command == "load-database":
        files = [f for pattern in args.files for f in list_files(spark, pattern)]
        login = {"user": args.user} if args.user else {}
        if args.password_variable:
            login["password"] = os.environ[args.password_variable]
        added = database_appends.append_files_once(
            spark, files, args.url, args.table, args.quarantine, jdbc_properties(args.driver, **login), args.color
        )
        print(f"appended {added}")
    elif args.command == "ingest":
        ingest.incremental_ingest(
            spark, args.watch, args.sink, args.checkpoint, args.color,
            max_files_per_trigger=args.files_per_batch,
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
