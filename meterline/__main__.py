"""Command line: run the monthly pipeline, a backfill, or one query into a Parquet folder.

    python -m meterline refresh  --landing L --warehouse W --month 2024-06
    python -m meterline backfill --warehouse W --first 2023-01 --last 2024-12
    python -m meterline query top_zones_by_passengers --tables DIR --out PATH
    python -m meterline sql "SELECT ..." --warehouse W

On a cluster, submit ``meterline/__main__.py`` with ``spark-submit`` and the same arguments
(with the package on the Python path).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from meterline.plans import adhoc, analytics, network, quality, questions, reports, typed
from meterline.session import use_utc
from meterline.warehouse import pipeline
from meterline.warehouse.tables import Warehouse

# Queries runnable by name over a folder of input tables (or a warehouse with --warehouse).
QUERIES = {
    "total_trips": questions.total_trips,
    "trips_within_day": questions.trips_within_day,
    "longest_trip_day": questions.longest_trip_day,
    "distance_distribution": questions.distance_distribution,
    "all_answers": questions.all_answers,
    "top_zones_by_passengers": reports.top_zones_by_passengers,
    "borough_ride_ranking": reports.borough_ride_ranking,
    "borough_rank_changes": reports.borough_rank_changes,
    "current_top_boroughs": reports.current_top_boroughs,
    "monthly_trip_summary": analytics.monthly_trip_summary,
    "daily_trip_counts": analytics.daily_trip_counts,
    "top_routes_overall": analytics.top_routes_overall,
    "distance_quartiles_by_borough": analytics.distance_quartiles_by_borough,
    "route_fare_outliers": analytics.route_fare_outliers,
    "trip_quality_by_file": quality.trip_quality_by_file,
    "dedupe_raw_trips": quality.dedupe_raw_trips,
    "ledger_consistency": quality.ledger_consistency,
    "typed_borough_ride_ranking": typed.typed_borough_ride_ranking,
    "zone_flow_pagerank": network.zone_flow_pagerank,
    "sql_guard": adhoc.sql_guard,
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="meterline", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="stage new files, load silver, write the month's reports")
    r.add_argument("--landing", required=True)
    r.add_argument("--warehouse", required=True)
    r.add_argument("--month", required=True, help="yyyy-MM")
    b = sub.add_parser("backfill", help="write the month reports for a range of months")
    b.add_argument("--warehouse", required=True)
    b.add_argument("--first", required=True)
    b.add_argument("--last", required=True)
    q = sub.add_parser("query", help="run one query and write its rows as Parquet")
    q.add_argument("name", choices=sorted(QUERIES))
    src = q.add_mutually_exclusive_group(required=True)
    src.add_argument("--tables", help="folder of input tables")
    src.add_argument("--warehouse", help="warehouse root to read the stored fact from")
    q.add_argument("--out", required=True)
    s = sub.add_parser("sql", help="run one read-only query over the registered layers")
    s.add_argument("text")
    s.add_argument("--warehouse", required=True)
    s.add_argument("--out", help="write all rows here as Parquet instead of printing them")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"meterline-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    use_utc(spark)
    if args.command == "refresh":
        wh = Warehouse(spark, args.warehouse)
        counts = pipeline.monthly_refresh(wh, args.landing, args.month, dt.datetime.now(dt.timezone.utc))
        counts.show(truncate=False)
    elif args.command == "backfill":
        pipeline.backfill(Warehouse(spark, args.warehouse), args.first, args.last)
    elif args.command == "query":
        source = args.tables if args.tables else Warehouse(spark, args.warehouse)
        QUERIES[args.name](spark, source).write.mode("overwrite").parquet(args.out)
    elif args.command == "sql":
        wh = Warehouse(spark, args.warehouse)
        wh.register()
        rows = adhoc.run_read_only(spark, args.text)
        if args.out:
            rows.write.mode("overwrite").parquet(args.out)
        else:
            for record in rows.toJSON().toLocalIterator():
                print(record)
    return 0


if __name__ == "__main__":
    sys.exit(main())
