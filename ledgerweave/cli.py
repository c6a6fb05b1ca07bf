"""Command line for the collation jobs.

    python -m ledgerweave.cli collate --clients C.csv --financials F.csv \\
        --out OUT --countries Netherlands "United Kingdom"
    python -m ledgerweave.cli campaigns --clients C.csv --financials F.csv \\
        --campaigns requests.json --out OUT
    python -m ledgerweave.cli collate-landed --lines landing_lines.parquet \\
        --out OUT --countries Netherlands "United Kingdom"

Omitted ``--countries`` mean an empty list, which selects no rows and writes
a header-only result.  Stage counts are logged at INFO level.  Under
``spark-submit`` the launcher's session settings apply.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from .plans.csv_job import collate_campaign_files, collate_csv_files
from .plans.landed_job import collate_landed
from .session import build_session


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or one with the tuned settings."""
    parser = argparse.ArgumentParser(prog="ledgerweave", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    files = commands.add_parser("collate", help="collate a client CSV and a financial CSV")
    requests = commands.add_parser("campaigns", help="collate both CSV inputs for every campaign, a folder each")
    requests.add_argument("--campaigns", "--campaigns_file", required=True,
                          help="requests, as JSON lines of campaign_id and countries")
    for sub in (files, requests):
        sub.add_argument("--clients", "--clients_file", required=True, help="client CSV file or folder")
        sub.add_argument("--financials", "--financials_file", required=True, help="financial CSV file or folder")
        sub.add_argument("--multi-line", action="store_true",
                         help="values may hold line breaks (each input file becomes one task)")
    files.add_argument("--infer-schema", action="store_true",
                       help="infer column types from the data (extra pass)")
    files.add_argument("--hot-key-share", type=float, default=None,
                       help="join keys holding at least this share of the financial "
                            "records apart from the rest (for sessions without adaptive "
                            "skew handling)")
    files.add_argument("--single-file", action="store_true",
                       help="write one CSV file, through one task")
    landed = commands.add_parser("collate-landed", help="collate landed files kept as lines")
    landed.add_argument("--lines", required=True, help="Parquet table of client landed lines")
    landed.add_argument("--financial-lines", help="Parquet table of financial landed lines "
                                                  "(default: the same table)")
    for sub in (files, requests, landed):
        sub.add_argument("--out", required=True, help="output folder (replaced)")
    for sub in (files, landed):
        sub.add_argument("--countries", nargs="*", default=[], help="countries to keep")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = spark or build_session()
    if args.command == "collate":
        collate_csv_files(spark, args.clients, args.financials, args.out, args.countries,
                          infer_schema=args.infer_schema, hot_key_share=args.hot_key_share,
                          multi_line=args.multi_line, single_file=args.single_file)
    elif args.command == "campaigns":
        campaigns = spark.read.schema("campaign_id BIGINT, countries ARRAY<STRING>").json(args.campaigns)
        collate_campaign_files(spark, args.clients, args.financials, campaigns, args.out, multi_line=args.multi_line)
    else:
        lines = spark.read.parquet(args.lines)
        fin = spark.read.parquet(args.financial_lines) if args.financial_lines else None
        collate_landed(lines, args.out, args.countries, financials_lines=fin)


if __name__ == "__main__":
    main()
