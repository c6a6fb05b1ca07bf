"""Keep the marketing extract current while financial records stream in.

Financial records arrive as files (Parquet, one or more records each) in a
folder.  The stream is read with a declared schema and each micro-batch is
joined to the client table as it is when the batch runs, so no join state is
kept.  Late records (recorded long before they were ingested) are joined like
any other; nothing is dropped for lateness.

Exactly-once: the query checkpoint records which files each batch took, and
every batch writes CSV into its own ``batch_id=N`` folder with overwrite, so a
batch replayed after a crash replaces what it had half written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import select_columns
from ..plans.collation import collate_evenly
from ..plans.spec import STANDARD_SPEC, CollationSpec
from ..sources.csv import KEEP_EMPTY_READ, KEEP_EMPTY_WRITE, WRITE_OPTIONS, check_output_path, read_csv
from .landed import batch_folder, start_batches

FINANCIAL_SCHEMA = ("id BIGINT, btc_a STRING, cc_t STRING, cc_n STRING, amount DOUBLE, "
                    "recorded_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ")
COLLATED_SCHEMA = ("client_identifier BIGINT, email STRING, country STRING, "
                   "bitcoin_address STRING, credit_card_type STRING")


def financial_stream(spark: SparkSession, source_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Financial records arriving as Parquet files in ``source_dir``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds how many
    go into one micro-batch.
    """
    reader = spark.readStream.schema(FINANCIAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_financials_collation(spark: SparkSession, source_dir: str,
                               clients: DataFrame | Callable[[SparkSession], DataFrame],
                               out_dir: str, checkpoint_dir: str,
                               countries: Iterable | None,
                               spec: CollationSpec = STANDARD_SPEC,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Start the streaming collation; returns the running query.

    ``available_now=True`` processes everything that has arrived and stops
    (a scheduled incremental run); ``False`` keeps running and picks up new
    files every few seconds.  ``clients`` is a function that opens the client
    table for each batch, which finds clients that arrived while the query
    runs, or a DataFrame, whose files are those listed when it was made.
    """
    open_clients = clients if callable(clients) else lambda session: clients
    check_output_path(out_dir, [open_clients(spark), source_dir], spark)
    countries = list(countries or [])

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = collate_evenly(open_clients(batch.sparkSession), batch, countries, spec)
        (rows.write.mode("overwrite").options(**WRITE_OPTIONS).options(**KEEP_EMPTY_WRITE)
         .csv(batch_folder(out_dir, batch_id)))

    # A batch's scan is planned before ``step``, so columns are chosen here.
    stream = select_columns(financial_stream(spark, source_dir, max_files_per_trigger), spec.financials_columns)
    return start_batches(stream, step, checkpoint_dir, available_now)


def read_collated_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows a streaming collation has committed to ``out_dir`` so far."""
    return read_csv(spark, out_dir, schema=COLLATED_SCHEMA, multi_line=True,
                    **KEEP_EMPTY_READ).drop("batch_id")
