"""The file-to-file collation over landed CSV files.

Client and financial files are parsed with declared column names and types
(no inference pass), files whose header lacks an expected column contribute
no rows, and the standard collation runs on the parsed records.  The parsed
records -- only the kept columns -- are checkpointed once into the cluster's
checkpoint folder, so the stage counts and the write read them instead of
parsing twice, and losing an executor afterwards loses no parsing work.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.csv import check_output_path, write_csv
from ..sources.landed import read_landed_files, read_landed_kinds
from .collation import collate_evenly, log_stage_counts
from .spec import STANDARD_SPEC, CollationSpec

log = logging.getLogger("ledgerweave.landed")


def collate_landed(clients_lines: DataFrame, out_path: str, countries: Iterable | None = None,
                   financials_lines: DataFrame | None = None,
                   spec: CollationSpec = STANDARD_SPEC) -> DataFrame:
    """Parse landed client and financial files, collate, write CSV to ``out_path``.

    ``clients_lines`` and ``financials_lines`` are landed-lines tables
    holding the client files (``clients/...``) and the financial files
    (``financials/...``); one table may hold both.  Omitted ``countries``
    mean an empty list: no rows, and a header-only output.  Earlier content
    of ``out_path`` is replaced.  Returns the collated DataFrame.
    """
    client_cols = list(spec.clients_columns or ("id", "email", "country"))
    financial_cols = list(spec.financials_columns or ("id", "btc_a", "cc_t"))
    check_output_path(out_path, [clients_lines] if financials_lines is None
                      else [clients_lines, financials_lines])
    checkpoint_root(clients_lines.sparkSession)
    if financials_lines is None or financials_lines is clients_lines:
        # One table holds both kinds: parse it once and checkpoint both
        # typed record sets together, tagged by kind.
        financials_lines = clients_lines
        parts = read_landed_kinds(clients_lines, {"clients": client_cols,
                                                  "financials": financial_cols})
        both = (parts["clients"].withColumn("__kind", F.lit("clients"))
                .unionByName(parts["financials"].withColumn("__kind", F.lit("financials")),
                             allowMissingColumns=True)
                .checkpoint(eager=True))
        clients = both.where(F.col("__kind") == "clients").select(*client_cols)
        financials = both.where(F.col("__kind") == "financials").select(*financial_cols)
    else:
        clients = read_landed_files(clients_lines, "clients", columns=client_cols) \
            .checkpoint(eager=True)
        financials = read_landed_files(financials_lines, "financials", columns=financial_cols) \
            .checkpoint(eager=True)
    countries = list(countries or [])
    log_stage_counts(clients, financials, countries, spec)
    result = collate_evenly(clients, financials, countries, spec)
    write_csv(result, out_path, single_file=False, guard_inputs=[clients_lines, financials_lines])
    return result
