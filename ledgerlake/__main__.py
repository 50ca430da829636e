"""Command line of the lake's jobs: ``python -m ledgerlake JOB --lake FOLDER ...``; prints the job's report as JSON."""

from __future__ import annotations

import argparse
import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerlake.plans import jobs
from ledgerlake.session import RunContext, configure


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="ledgerlake", description="Run one job of the sales lake.")
    steps = top.add_subparsers(dest="job", required=True)

    def job(name: str, about: str, **inputs: str) -> argparse.ArgumentParser:
        step = steps.add_parser(name, help=about, description=about)
        step.add_argument("--lake", required=True, help="folder of the lake's tables")
        step.add_argument("--run-date", type=dt.date.fromisoformat, help="day that is processed (YYYY-MM-DD); today in UTC if left out")
        for option, meaning in inputs.items():
            step.add_argument(f"--{option}", required=True, help=meaning)
        return step

    orders, customers, catalog = "order export files, as a glob", "folder of the CRM deliveries", "Parquet table of product extracts"
    job("land-orders", "Land order files and set aside invalid rows.", orders=orders)
    job("land-customers", "Land CRM deliveries.", customers=customers)
    job("land-products", "Land the product catalog.", catalog=catalog)
    job("gate", "Check the landed orders; fails if they are not fit for use.")
    job("clean-orders", "Build the clean orders from all landed ones.")
    job("clean-customers", "Add the run date's CRM delivery to the clean customers.")
    job("clean-products", "Build the clean products.")
    job("merge-customers", "Apply the run date's CRM delivery to the customer dimension.")
    job("build-products", "Build the product dimension.")
    job("build-fact", "Build the sales fact.")
    job("export", "Write the star schema as Parquet.", target="folder to write to")
    job("nightly", "Run all steps in order.", orders=orders, customers=customers, catalog=catalog).add_argument(
        "--target", help="also export the star schema to this folder"
    )
    return top


def run(spark: SparkSession, arguments: Sequence[str] | None = None) -> dict:
    """Run the job that the arguments name and return its report."""
    args = parser().parse_args(arguments)
    configure(spark)
    lake, ctx = jobs.LakePaths(args.lake), RunContext.now()
    day = args.run_date or ctx.run_date
    match args.job:
        case "land-orders":
            return jobs.land_order_files(spark, args.orders, lake)
        case "land-customers":
            return {"rows": jobs.land_customer_files(spark, args.customers, lake)}
        case "land-products":
            return {"rows": jobs.land_products(spark.read.parquet(args.catalog), lake)}
        case "gate":
            return jobs.gate_raw_orders(spark, lake)
        case "clean-orders":
            return jobs.rebuild_silver_orders(spark, lake, ctx)
        case "clean-customers":
            return jobs.upsert_silver_customers(spark, lake, day, ctx)
        case "clean-products":
            return {"rows": jobs.rebuild_silver_products(spark, lake)}
        case "merge-customers":
            return jobs.merge_customer_dimension(spark, lake, day, ctx)
        case "build-products":
            return {"rows": jobs.rebuild_product_dimension(spark, lake)}
        case "build-fact":
            return jobs.rebuild_fact(spark, lake, ctx)
        case "export":
            return jobs.export_to_path(spark, lake, args.target)
        case _:
            catalog = spark.read.parquet(args.catalog)
            return jobs.nightly_run(spark, lake, day, args.orders, args.customers, catalog, ctx, warehouse_path=args.target)


if __name__ == "__main__":
    print(json.dumps(run(SparkSession.builder.appName("ledgerlake").getOrCreate()), default=str))
