"""The collation from CSV files to a CSV file.

Reads a client CSV and a financial CSV with header names, keeps the spec's
columns, filters, joins, renames, drops and writes the result -- the whole
file-to-file collation as one Spark plan with one write.  By default columns
are read as text or with a declared schema (no inference pass);
``infer_schema=True`` infers types from the data, at the cost of an extra
pass over each input.

Inference can give the two inputs different key types (one non-numeric id
makes a whole column text).  The key is then read as a 64-bit number on the
text side, and a key that is not a number matches nothing -- the inner join
could never have matched it to a numeric key anyway.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.names import col, require
from ..sources.csv import read_csv
from .collation import campaign_counts, collate_to_csv, write_campaign_extracts
from .spec import STANDARD_SPEC, CollationSpec

log = logging.getLogger("ledgerweave.collation")


def _align_keys(clients: DataFrame, financials: DataFrame, key: str
                ) -> tuple[DataFrame, DataFrame]:
    ckey, fkey = require(clients, key, "join key"), require(financials, key, "join key")
    ctype, ftype = clients.schema[ckey].dataType, financials.schema[fkey].dataType
    if isinstance(ctype, T.StringType) == isinstance(ftype, T.StringType):
        return clients, financials

    def numeric(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(name, col(name).try_cast("bigint"))

    if isinstance(ctype, T.StringType):
        clients = numeric(clients, ckey)
    else:
        financials = numeric(financials, fkey)
    return clients, financials


def collate_csv_files(spark: SparkSession, clients_path: str, financials_path: str,
                      out_path: str, countries: Iterable | None,
                      spec: CollationSpec = STANDARD_SPEC, infer_schema: bool = False,
                      clients_schema: str | None = None, financials_schema: str | None = None,
                      single_file: bool = False, hot_key_share: float | None = None,
                      multi_line: bool = False) -> DataFrame:
    """Collate two CSV inputs into a CSV output folder and return the result.

    Without a schema and without inference every column is read as text.
    ``multi_line=True`` reads quoted values holding line breaks correctly
    but makes every input file one task; keep the default for large inputs
    whose values have no line breaks (landed files with line breaks are
    better parsed from their lines, see ``sources.landed``).
    ``hot_key_share`` joins the keys holding at least that share of the
    financial records apart from the rest (see ``collate_to_csv``).
    ``single_file=True`` writes one part file for hand-off (see ``write_csv``).
    """
    clients = read_csv(spark, clients_path, schema=clients_schema,
                       infer_schema=infer_schema, multi_line=multi_line)
    financials = read_csv(spark, financials_path, schema=financials_schema,
                          infer_schema=infer_schema, multi_line=multi_line)
    clients, financials = _align_keys(clients, financials, spec.join_key)
    return collate_to_csv(clients, financials, out_path, list(countries or []), spec,
                          single_file=single_file, hot_key_share=hot_key_share)


def collate_campaign_files(spark: SparkSession, clients_path: str, financials_path: str, campaigns: DataFrame,
                           out_path: str, spec: CollationSpec = STANDARD_SPEC, multi_line: bool = False) -> DataFrame:
    """Collate two CSV inputs for every campaign, each into a CSV folder of its own.

    ``campaigns(campaign_id, countries)`` are the requests.  Columns are read as
    text, and empty fields as nulls, so an empty country matches nothing.  Logs
    the rows of both inputs and each campaign's filtered and joined rows.
    """
    clients = read_csv(spark, clients_path, multi_line=multi_line)
    financials = read_csv(spark, financials_path, multi_line=multi_line)
    rows = write_campaign_extracts(clients, financials, campaigns, out_path, spec)
    log.info("campaign inputs: %d clients, %d financials", clients.count(), financials.count())
    for row in campaign_counts(clients, financials, campaigns, spec).orderBy("campaign_id", "stage").collect():
        log.info("campaign %s %s: %d rows", row.campaign_id, row.stage, row.row_count)
    return rows
