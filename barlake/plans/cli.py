"""Command line for the enrichment job.

    spark-submit -m barlake.plans.cli --bucket s3a://landing/ --output-path s3a://out/enriched
    python -m barlake.plans.cli --data-path history/*.csv --output-path out/enriched --model-path out/model

Exactly one input: ``--data-path`` (CSV bar files with a header; the symbol
comes from the file name) or ``--bucket`` (landed Parquet objects).  The
target is a CSV export (default) or the keyed serving table.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barlake.functions.messages import symbol_from_file_name
from barlake.plans.enrich import create_serving_table, run_enrich_export, run_enrich_serving
from barlake.session import build_session
from barlake.sources.tables import csv_scan, parquet_scan


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="barlake-enrich", description=__doc__)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data-path", help="CSV bar files (header: timestamp,open,high,low,close,volume)")
    source.add_argument("--bucket", help="folder or URI of landed Parquet objects")
    parser.add_argument("--output-path", help="CSV export folder (overwritten)")
    parser.add_argument("--save-target", choices=["csv", "table"], default="csv")
    parser.add_argument("--table-location", help="serving table folder, for --save-target table")
    parser.add_argument("--table-name", default="market.bars", help="catalog name of the serving table")
    parser.add_argument("--model-path", help="where to save the fitted model")
    parser.add_argument("--mode", choices=["compat", "standard"], default="compat")
    parser.add_argument("--fill", choices=["drop", "zeroes", "mean"], default=None)
    parser.add_argument("--token", type=int, default=1, help="file-name token holding the symbol (CSV input)")
    parser.add_argument("--master", default=None)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    if args.save_target == "table" and args.mode != "compat":
        raise SystemExit("the serving table holds compat indicators; --mode standard needs a CSV export")
    library = logging.getLogger("barlake")
    library.setLevel("INFO")
    if not library.handlers:
        library.addHandler(logging.StreamHandler())
    existing = SparkSession.getActiveSession()
    spark = build_session(args.master, app_name="barlake-enrich")
    try:
        if args.data_path:
            landed = csv_scan(spark, args.data_path).select(
                symbol_from_file_name(F.col("file_name"), args.token).alias("symbol"),
                "timestamp", "open", "high", "low", "close", "volume",
                F.col("file_name").alias("object_name"),
                F.lit(None).cast("timestamp").alias("published_at"),
            )
        else:
            landed = parquet_scan(spark, args.bucket)
            if landed is None:
                logging.getLogger(__name__).warning("no landed objects under %s", args.bucket)
                return 0
        if args.save_target == "csv":
            if not args.output_path:
                raise SystemExit("--output-path is required for a CSV export")
            run_enrich_export(spark, landed, args.output_path, args.mode, args.fill, args.model_path)
        else:
            if not args.table_location:
                raise SystemExit("--table-location is required for the serving table")
            create_serving_table(spark, args.table_name, args.table_location)
            run_enrich_serving(spark, landed, args.table_location, args.table_name, model_path=args.model_path, fill=args.fill)
        return 0
    finally:
        if existing is None:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
