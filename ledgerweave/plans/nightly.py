"""The nightly run: landed files in, refreshed tables and mailing lists out."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.csv import check_output_path
from ..sources.landed import clean_records, malformed_report
from .audience import mailing_list
from .client_table import refresh_clients

log = logging.getLogger("ledgerweave.nightly")


def add_landed_records(financials: DataFrame, lines: DataFrame) -> DataFrame:
    """The financial table with the clean records of the landed files.

    Added records carry their file and line, by which a later run over the same
    files knows them; they have no amount and no times.
    """
    origin = {"file_name": "string", "line_no": "bigint"}
    stored = financials.withColumns({name: F.lit(None).cast(kind) for name, kind in origin.items()
                                     if name not in financials.columns})
    known = stored.where("file_name IS NOT NULL").select(*origin)
    landed = clean_records(lines, "financials").join(known, list(origin), "left_anti")
    return stored.unionByName(landed, allowMissingColumns=True)


def write_lists(rows: DataFrame, campaigns: DataFrame, folder: str) -> None:
    """Write each campaign's rows as Parquet into ``folder/campaign_id=ID``,
    replacing its earlier list, also by an empty one."""
    (rows.hint("rebalance", "campaign_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("campaign_id").parquet(folder))
    # Campaign requests are configuration, so their ids are few.
    empty = campaigns.select("campaign_id").join(rows.select("campaign_id").distinct(), "campaign_id", "left_anti")
    for row in empty.collect():
        rows.drop("campaign_id").limit(0).write.mode("overwrite").parquet(f"{folder}/campaign_id={row.campaign_id}")


def nightly_run(clients: DataFrame, financials: DataFrame, lines: DataFrame, campaigns: DataFrame,
                tables_out: str, lists_out: str) -> DataFrame:
    """Take in the landed files and write every campaign's current mailing list.

    Under ``tables_out``, one folder per night, go the refreshed ``clients``, all
    ``financials`` and the ``quarantine`` of bad records with their problems.
    The next night starts from these tables; files that are still there add
    nothing twice.  ``lists_out`` stays the same and holds a folder for each
    campaign.  Returns the lists, read back.
    """
    spark, tables_out, lists_out = clients.sparkSession, tables_out.rstrip("/"), lists_out.rstrip("/")
    for folder in (tables_out, lists_out):
        check_output_path(folder, [clients, financials, lines, campaigns])
    written = {}
    for name, rows in (("clients", refresh_clients(clients, lines)), ("financials", add_landed_records(financials, lines)),
                       ("quarantine", malformed_report(lines))):
        rows.write.mode("overwrite").parquet(f"{tables_out}/{name}")
        written[name] = spark.read.schema(rows.schema).parquet(f"{tables_out}/{name}")
        log.info("nightly run wrote %s/%s", tables_out, name)
    lists = mailing_list(written["clients"], written["financials"], campaigns)
    write_lists(lists, campaigns, lists_out)
    return spark.read.schema(lists.schema).parquet(lists_out).join(
        F.broadcast(campaigns.select("campaign_id")), "campaign_id").select(*lists.columns)
