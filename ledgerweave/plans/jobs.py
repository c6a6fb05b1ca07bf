"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``client_profiles``, ``client_financials``, ``campaign_targets``,
``collation_specs``, ``landing_lines``; one ``NAME.parquet`` each) and
returns a DataFrame.  Jobs that write take an ``out_path``, whose earlier
content each run replaces; without one they use a fresh folder under the
cluster's shared checkpoint folder.  The export jobs return their files read
back, which proves the files hold the rows; the collation jobs return the
rows themselves, since reading CSV back turns empty strings into nulls.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import drop_columns, rename_by_mapping, rename_columns, select_columns
from ..operators.audit import collation_counts, join_fanout, key_profile, unmatched_keys
from ..operators.filters import filter_in, filter_where
from ..operators.joins import find_hot_keys, join_on
from ..session import work_folder
from ..sources.csv import read_csv, write_csv
from ..sources.landed import (header_report, load_reconciliation, malformed_report,
                               read_landed_files, read_landed_kinds)
from ..sources.largecsv import read_large_csv
from . import collation as C
from . import history
from .audience import mailing_list, missed_spellings
from .client_table import refresh_clients
from .landed_job import collate_landed
from .nightly import nightly_run
from .persons import link_client_ids as link_ids
from .spec import MARKETING_COUNTRIES, STANDARD_SPEC, load_spec
from .validation import validate_specs

log = logging.getLogger("ledgerweave.jobs")

CLIENT_SCHEMA = ("id BIGINT, first_name STRING, last_name STRING, email STRING, country STRING, "
                 "phone STRING, postal_address STRING, exported_at TIMESTAMP_NTZ")
COLLATED_SCHEMA = ("client_identifier BIGINT, email STRING, country STRING, "
                   "bitcoin_address STRING, credit_card_type STRING")


# Declared schemas of the tables the jobs read.  Reading with a declared
# schema skips the footer-reading job that schema inference starts for every
# read.
TABLE_SCHEMAS = {
    "client_profiles": CLIENT_SCHEMA,
    "client_financials": ("id BIGINT, btc_a STRING, cc_t STRING, cc_n STRING, amount DOUBLE, "
                          "recorded_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"),
    "landing_lines": "file_name STRING, line_no BIGINT, line STRING",
    "campaign_targets": ("campaign_id BIGINT, campaign_name STRING, countries ARRAY<STRING>, "
                         "requested_at TIMESTAMP_NTZ"),
    "collation_specs": ("spec_id BIGINT, clients_columns ARRAY<STRING>, "
                        "financials_columns ARRAY<STRING>, filter_column STRING, join_key STRING, "
                        "renames ARRAY<STRUCT<original_name: STRING, new_name: STRING>>, "
                        "drop_columns ARRAY<STRING>"),
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, read with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _hot_keys_if_needed(financials: DataFrame) -> list | None:
    """Hot financial ids to join apart, only when the session cannot split
    skewed joins itself (see ``collation.collate_to_csv``)."""
    if C.adaptive_skew_join_enabled(financials):
        return None
    return find_hot_keys(financials, "id", C.fallback_hot_key_share(financials))


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (table(spark, tables_dir, "client_profiles"),
            table(spark, tables_dir, "client_financials"))


# -- the marketing collation -------------------------------------------------

def marketing_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails and countries of Dutch and British clients with their wallet
    addresses and card types: the standard collation, as a lazy plan."""
    clients, financials = _inputs(spark, tables_dir)
    return C.collate(clients, financials, MARKETING_COUNTRIES, hot_keys=_hot_keys_if_needed(financials))


def collate_marketing_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The marketing extract as a job: reads only the kept columns, logs the
    four stage counts, writes the rows as CSV into a fresh folder under the
    shared checkpoint folder (refusing a folder that holds an input), and
    returns the rows themselves."""
    clients, financials = _inputs(spark, tables_dir)
    out = out_path or work_folder(spark, "collate_marketing_export")
    return C.collate_to_csv(clients, financials, out, MARKETING_COUNTRIES)


def collation_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each stage of the marketing collation, in one aggregate job."""
    clients, financials = _inputs(spark, tables_dir)
    return collation_counts(clients, financials, MARKETING_COUNTRIES)


def preview_collated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows of the extract in a repeatable order."""
    return C.preview_collation(*_inputs(spark, tables_dir), MARKETING_COUNTRIES)


def preview_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any twenty rows of the extract, cheaply, without printing them."""
    return C.preview_collation(*_inputs(spark, tables_dir), MARKETING_COUNTRIES, ordered=False)


def collate_standard_spec(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The marketing collation driven by stored spec 1, exported as CSV.

    The spec is read and checked against the input schemas before any data
    is read; the result is written as CSV to a fresh folder, and returned as
    the exact rows (a CSV read-back would turn empty strings into nulls).
    """
    clients, financials = _inputs(spark, tables_dir)
    spec = load_spec(table(spark, tables_dir, "collation_specs"), 1)
    out = out_path or work_folder(spark, "collate_standard_spec")
    return C.collate_to_csv(clients, financials, out, MARKETING_COUNTRIES, spec)


def collate_by_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid stored spec run for every campaign's country list.

    Each spec keeps, filters, joins, renames and drops differently, so the
    results differ in columns; they are reported as one row per spec,
    campaign and output row, with the row packed into a JSON object that
    keeps its nulls.  Invalid specs are skipped (``validate_collation_specs``
    says why); without a valid one there are no rows.
    """
    specs = table(spark, tables_dir, "collation_specs").orderBy("spec_id").collect()
    return C.collate_specs(*_inputs(spark, tables_dir), table(spark, tables_dir, "campaign_targets"),
                           [C.CollationSpec.from_dict(row.asDict(recursive=True)) for row in specs])


# -- campaigns ----------------------------------------------------------------

def collate_all_campaigns(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The marketing collation for every campaign request, in one plan.

    Each campaign's rows are also written as CSV into its own folder
    (``campaign_id=ID``; header-only for a campaign without rows) under a
    fresh folder in the shared checkpoint folder; the rows are returned with
    their campaign id.
    """
    clients, financials = _inputs(spark, tables_dir)
    campaigns = table(spark, tables_dir, "campaign_targets")
    return C.write_campaign_extracts(clients, financials, campaigns,
                                     out_path or work_folder(spark, "collate_all_campaigns"))


def campaign_extract_folders(spark: SparkSession, tables_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Every campaign's extract written to a CSV folder of its own under
    ``out_path`` (a fresh folder if omitted), and all folders read back."""
    out_path = out_path or work_folder(spark, "campaign_extract_folders")
    clients, financials = _inputs(spark, tables_dir)
    C.write_campaign_extracts(clients, financials, table(spark, tables_dir, "campaign_targets"), out_path)
    rows = read_csv(spark, out_path, schema=f"{COLLATED_SCHEMA}, campaign_id BIGINT", multi_line=True)
    return rows.select("campaign_id", *C.COLLATED_COLUMNS)


def campaign_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience and extract size of every campaign before anything is written."""
    clients, financials = _inputs(spark, tables_dir)
    return C.campaign_counts(clients, financials, table(spark, tables_dir, "campaign_targets"))


def approx_campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients reached by every campaign."""
    clients, financials = _inputs(spark, tables_dir)
    return C.campaign_reach(clients, financials, table(spark, tables_dir, "campaign_targets"))


def campaign_mailing_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to mail in each campaign, with card types and number of wallets."""
    return mailing_list(*_inputs(spark, tables_dir), table(spark, tables_dir, "campaign_targets"))


def missed_country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients each campaign misses only by how their country is typed."""
    return missed_spellings(*_inputs(spark, tables_dir), table(spark, tables_dir, "campaign_targets"))


def collate_as_recorded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marketing extract with each financial record once, and its client as
    of when it was made."""
    return history.collate_as_recorded(*_inputs(spark, tables_dir), MARKETING_COUNTRIES)


def campaign_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who joined, left or changed on each mailing list since its request."""
    return history.mailing_list_changes(*_inputs(spark, tables_dir), table(spark, tables_dir, "campaign_targets"))


def campaign_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients of each campaign traded before and after it."""
    return history.campaign_response(*_inputs(spark, tables_dir), table(spark, tables_dir, "campaign_targets"))


def link_client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person that every client id belongs to."""
    return link_ids(*_inputs(spark, tables_dir))


def nightly_campaign_run(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The whole nightly run: landed files taken in, tables refreshed, bad records
    set aside and every campaign's mailing list written, then read back."""
    out = out_path or work_folder(spark, "nightly_campaign_run")
    return nightly_run(*_inputs(spark, tables_dir), _lines(spark, tables_dir),
                       table(spark, tables_dir, "campaign_targets"), f"{out}/tables", f"{out}/lists")


# -- single operators ---------------------------------------------------------

def select_client_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured client columns only; personal columns never leave the scan."""
    clients, _ = _inputs(spark, tables_dir)
    return select_columns(clients, list(STANDARD_SPEC.clients_columns))


def filter_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client records of the marketing countries, matched exactly."""
    clients, _ = _inputs(spark, tables_dir)
    return filter_in(clients, "country", MARKETING_COUNTRIES)


def filter_card_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financial records paid with visa or mastercard, matched exactly."""
    _, financials = _inputs(spark, tables_dir)
    return filter_in(financials, "cc_t", ["visa", "mastercard"])


def filter_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financial records selected by a SQL predicate: clients 1 and 10."""
    _, financials = _inputs(spark, tables_dir)
    return filter_where(financials, "id in (1, 10)")


def join_clients_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept client record paired with each of its financial records."""
    clients, financials = _inputs(spark, tables_dir)
    kept = select_columns(financials, list(STANDARD_SPEC.financials_columns))
    return join_on(select_columns(clients, list(STANDARD_SPEC.clients_columns)), kept, "id",
                   hot_keys=_hot_keys_if_needed(kept))


def join_on_named_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both whole tables joined on the caller-named key ``id``."""
    clients, financials = _inputs(spark, tables_dir)
    return join_on(clients, financials, "id", hot_keys=_hot_keys_if_needed(financials))


def rename_financial_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The financial table with spec 1's ordered renames applied."""
    _, financials = _inputs(spark, tables_dir)
    spec = load_spec(table(spark, tables_dir, "collation_specs"), 1)
    return rename_columns(financials, spec.renames)


def rename_chained_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client table with spec 3's chained renames applied in order."""
    clients, _ = _inputs(spark, tables_dir)
    spec = load_spec(table(spark, tables_dir, "collation_specs"), 3)
    return rename_columns(clients, spec.renames)


def rename_ignoring_bad_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client table with spec 4's renames, skipping blank and absent entries."""
    clients, _ = _inputs(spark, tables_dir)
    spec = load_spec(table(spark, tables_dir, "collation_specs"), 4)
    return rename_columns(clients, spec.renames)


def rename_by_mapping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client table with ``email`` renamed to ``contact`` in place."""
    clients, _ = _inputs(spark, tables_dir)
    return rename_by_mapping(clients, {"email": "contact"})


def drop_columns_if_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client table without phone and postal address (cc_n is absent)."""
    clients, _ = _inputs(spark, tables_dir)
    return drop_columns(clients, ["phone", "postal_address", "cc_n"])


# -- join audits --------------------------------------------------------------

def join_fanout_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows each client id produces, from per-id counts of both sides."""
    clients, financials = _inputs(spark, tables_dir)
    return join_fanout(clients, financials, "id")


def unmatched_financial_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financial ids the inner join loses (no client record, or null)."""
    clients, financials = _inputs(spark, tables_dir)
    return unmatched_keys(financials, clients, "id")


def join_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, repeats and the heaviest id of both inputs' join key."""
    clients, financials = _inputs(spark, tables_dir)
    return key_profile(clients, "id", "client_profiles").unionByName(
        key_profile(financials, "id", "client_financials"))


def validate_collation_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored spec checked against the two input tables' columns."""
    clients, financials = _inputs(spark, tables_dir)
    return validate_specs(table(spark, tables_dir, "collation_specs"),
                          clients.columns, financials.columns)


# -- exports ------------------------------------------------------------------

def export_collated_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The marketing extract written as CSV by the executors, read back."""
    clients, financials = _inputs(spark, tables_dir)
    out = out_path or work_folder(spark, "export_collated_csv")
    result = marketing_extract(spark, tables_dir)
    write_csv(result, out, guard_inputs=[clients, financials])
    return read_csv(spark, out, schema=COLLATED_SCHEMA, multi_line=True)


def export_collated_single_file(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The marketing extract as exactly one CSV file with one header, read back."""
    clients, financials = _inputs(spark, tables_dir)
    out = out_path or work_folder(spark, "export_collated_single_file")
    result = marketing_extract(spark, tables_dir)
    write_csv(result, out, single_file=True, guard_inputs=[clients, financials])
    return read_large_csv(spark, out, COLLATED_SCHEMA)


def export_profiles_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The whole client table exported as CSV for hand-off, read back."""
    clients, _ = _inputs(spark, tables_dir)
    out = out_path or work_folder(spark, "export_profiles_csv")
    write_csv(clients, out)
    return read_csv(spark, out, schema=CLIENT_SCHEMA, multi_line=True)


# -- landed CSV files ----------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landing_lines")


def read_client_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed client file parsed into typed client records."""
    return read_landed_files(_lines(spark, tables_dir), "clients")


def read_client_files_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed client records with only id, email and country extracted."""
    return read_landed_files(_lines(spark, tables_dir), "clients",
                             columns=list(STANDARD_SPEC.clients_columns))


def read_financial_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed financial file parsed into typed financial records."""
    return read_landed_files(_lines(spark, tables_dir), "financials")


def check_landed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: its header, whether it is complete and in order."""
    return header_report(_lines(spark, tables_dir))


def malformed_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of ragged landed records and unusable ids."""
    return malformed_report(_lines(spark, tables_dir))


def collate_landed_files(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The file-to-file job over the landed files: parse, collate for the
    Netherlands and the United Kingdom, write CSV, and read it back."""
    out = out_path or work_folder(spark, "collate_landed_files")
    collate_landed(_lines(spark, tables_dir), out, MARKETING_COUNTRIES)
    return read_csv(spark, out, schema=COLLATED_SCHEMA, multi_line=True)


def landed_collation_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of the landed-file collation: parsed client
    records, parsed financial records, the country filter and the join."""
    parts = read_landed_kinds(_lines(spark, tables_dir),
                              {"clients": ["id", "email", "country"],
                               "financials": ["id", "btc_a", "cc_t"]})
    return collation_counts(parts["clients"], parts["financials"], MARKETING_COUNTRIES)


def refresh_client_table(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The current record of every client, from the client table and the landed
    client files.  Quarantined records stay out; their report is written as
    Parquet to ``out_path`` or a fresh folder, which is logged."""
    clients, _ = _inputs(spark, tables_dir)
    lines = _lines(spark, tables_dir)
    report = out_path or work_folder(spark, "refresh_client_table")
    malformed_report(lines.where(F.col("file_name").startswith("clients/"))).write.mode("overwrite").parquet(report)
    log.info("quarantined client records are listed in %s", report)
    return refresh_clients(clients, lines)


def landed_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: data records, quarantined records and loaded records."""
    return load_reconciliation(_lines(spark, tables_dir))
