"""Run a whole job from the command line.

    python -m tessera retail    --input /data/landed --output /shared/out/retail
    python -m tessera directory --input /data/landed --output /shared/out/directory \\
                                [--jdbc-url jdbc:postgresql://db/analytics --jdbc-driver org.postgresql.Driver]
    python -m tessera customers --input /data/landed --output /shared/out/customers \\
                                --restricted /restricted/customers [--as-of 2025-01-01]

``--input`` is a folder of landed tables (``<name>.parquet``). With ``--raw`` the
jobs start from what was delivered instead: the retail job from a folder of CSV
tables, the customers job from nested JSON documents, and the directory job from
a table of URLs (Parquet, column ``url``), which it fetches and lands first. The session
comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings apply. Only paths and row counts are printed, never data.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def fetched_institutions(spark: SparkSession, urls: str, output: str) -> DataFrame:
    """Fetch every URL of a table once, land the responses, and parse the landed copy."""
    from tessera.plans.directory.core import RECORD_COLUMNS, institutions_from_responses
    from tessera.sources.http import fetch_json

    landed = f"{output.rstrip('/')}/responses"
    fetch_json(spark.read.parquet(urls)).write.parquet(landed)
    return institutions_from_responses(spark.read.parquet(landed)).select(*RECORD_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description="Run a tessera job over landed tables.")
    parser.add_argument("job", choices=["retail", "directory", "customers"])
    parser.add_argument("--input", required=True, help="folder of landed <name>.parquet tables")
    parser.add_argument("--raw", action="store_true", help="input is raw: CSV tables, JSON documents or a table of URLs")
    parser.add_argument("--output", required=True, help="shared folder for the job's outputs")
    parser.add_argument("--restricted", help="folder for restricted outputs (customers job)")
    parser.add_argument("--as-of", default="2025-01-01", help="run date for ages and load times (customers job)")
    parser.add_argument("--jdbc-url", help="database for the directory job's tables (default: embedded, in-process)")
    parser.add_argument("--jdbc-driver", help="JDBC driver class for --jdbc-url")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    if args.job == "retail":
        from tessera.plans.retail.queries import read_retail_inputs, run_retail_job

        raw, stores, products = read_retail_inputs(spark, args.input, fmt="csv" if args.raw else "parquet")
        result = run_retail_job(spark, raw, stores, products, args.output)
    elif args.job == "directory":
        from tessera.plans.directory.queries import embedded_database, read_institutions, run_directory_job
        from tessera.sinks import JdbcTarget

        if args.jdbc_url:
            target = JdbcTarget(args.jdbc_url, {"driver": args.jdbc_driver} if args.jdbc_driver else {})
        else:
            target = embedded_database(spark, "tessera_directory")
        institutions = fetched_institutions(spark, args.input, args.output) if args.raw else read_institutions(spark, args.input)
        result = run_directory_job(spark, institutions, args.output, target)
    else:
        from tessera.plans.customers.queries import run_customer_job
        from tessera.sources.files import read_json_nested
        from tessera.sources.landed import LANDED_SCHEMAS
        from tessera.sources.tables import read_named

        restricted = args.restricted or f"{args.output.rstrip('/')}/restricted"
        as_of = dt.datetime.fromisoformat(args.as_of)
        if args.raw:
            docs = read_json_nested(spark, args.input, LANDED_SCHEMAS["company_docs"])
        else:
            docs = read_named(spark, args.input, "company_docs")
        result = run_customer_job(spark, docs, args.output, restricted, as_of)
    print(f"{args.job}: wrote {args.output} ({result.count()} result rows)")


if __name__ == "__main__":
    main()
