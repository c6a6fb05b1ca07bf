"""Load and collate landed CSV files as they arrive.

Landed files arrive as Parquet files of landed lines (``file_name, line_no,
line``), each holding whole landed files.  The file source never splits a
file across micro-batches, so every micro-batch holds complete landed files
and the batch parser (``sources.landed``) applies to it unchanged; parsing
needs ordered window scans that a streaming plan cannot run, which is why
the work happens in ``foreachBatch``.

Exactly-once: the query checkpoint records which files each batch took.
Each batch writes to its own ``batch_id=N`` folder with overwrite, so a batch
replayed after a crash replaces what it had half written instead of adding
to it, and no batch's rows are ever written twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from ..functions.names import col
from ..operators.filters import filter_in
from ..operators.joins import broadcast_if_small
from ..plans.collation import collate_evenly
from ..plans.spec import STANDARD_SPEC, CollationSpec
from ..sources.csv import WRITE_OPTIONS, read_csv
from ..sources.landed import EXPECTED_COLUMNS, read_landed_files, read_landed_kinds

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
COLLATED_SCHEMA = ("client_identifier BIGINT, email STRING, country STRING, "
                   "bitcoin_address STRING, credit_card_type STRING")


def landed_line_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines arriving as Parquet files in ``source_dir`` (declared schema)."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def start_batches(stream: DataFrame, step, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_landed_loader(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        kind: str = "clients", max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Parse landed files of ``kind`` as they arrive into a Parquet table.

    Rows are those of the batch reader: one per data record, with its
    file name; files whose header lacks an expected column give no rows.
    """
    prefix = kind + "/"

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("file_name").startswith(prefix))
        read_landed_files(lines, kind).write.mode("overwrite").parquet(
            batch_folder(out_dir, batch_id))

    stream = landed_line_stream(spark, source_dir, max_files_per_trigger)
    return start_batches(stream, load, checkpoint_dir, available_now)


def read_loaded(spark: SparkSession, out_dir: str, kind: str = "clients") -> DataFrame:
    """The records a landed loader has written so far (batch folders merged)."""
    columns = ["file_name", *EXPECTED_COLUMNS[kind]]
    return spark.read.parquet(out_dir).select(*columns)


def _store(rows: DataFrame, key: str, buckets: int, folder: str) -> None:
    """Write a batch's records in buckets of their key.  Rebalancing gives each
    bucket a file of its own, and a hot key several."""
    (rows.withColumn("bucket", F.pmod(F.hash(col(key)), F.lit(buckets))).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(folder))


def start_landed_collation(spark: SparkSession, source_dir: str, state_dir: str, out_dir: str,
                           checkpoint_dir: str, countries: Iterable | None,
                           spec: CollationSpec = STANDARD_SPEC,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Keep the landed-file collation current as client and financial files arrive.

    Every batch parses its new client and financial files and stores them
    under ``state_dir`` in ``batch_id=N`` folders -- clients already filtered
    to ``countries``, financial records without null ids, both trimmed to the
    kept columns.  The batch's new output rows are

        new clients x financials of batches <= N
      + clients of batches < N x new financials,

    so each client-financial pair is emitted exactly once, by the batch in
    which its later half arrived, whichever kind arrives first.

    Stored records lie in ``buckets`` folders by a hash of the join key, and a
    batch opens only the buckets of its own keys.  The number must stay the
    same for as long as the state is used; about the number of keys in a
    usual batch keeps most buckets closed.
    """
    countries = list(countries or [])
    client_cols = list(spec.clients_columns or EXPECTED_COLUMNS["clients"])
    financial_cols = list(spec.financials_columns or EXPECTED_COLUMNS["financials"])
    clients_state = f"{state_dir.rstrip('/')}/clients"
    financials_state = f"{state_dir.rstrip('/')}/financials"

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parts = read_landed_kinds(batch, {"clients": client_cols, "financials": financial_cols})
        clients = filter_in(parts["clients"], spec.filter_column, countries).where(col(spec.join_key).isNotNull())
        financials = parts["financials"].where(col(spec.join_key).isNotNull())
        _store(clients, spec.join_key, buckets, batch_folder(clients_state, batch_id))
        _store(financials, spec.join_key, buckets, batch_folder(financials_state, batch_id))

        def stored(root: str, like: DataFrame) -> DataFrame:
            schema = StructType([*like.schema, StructField("batch_id", IntegerType()), StructField("bucket", IntegerType())])
            return session.read.schema(schema).parquet(root)
        all_c, all_f = stored(clients_state, clients), stored(financials_state, financials)
        new_c, new_f = (rows.where(F.col("batch_id") == batch_id) for rows in (all_c, all_f))

        def met_by(new: DataFrame, rows: DataFrame) -> DataFrame:
            """The rows in the buckets of a batch's own records."""
            found = [row.bucket for row in new.select("bucket").distinct().collect()]
            return rows.where(F.col("bucket").isin(found))

        def plain(rows: DataFrame) -> DataFrame:
            return rows.drop("batch_id", "bucket")
        upto_f = met_by(new_c, all_f.where(F.col("batch_id") <= batch_id))
        old_c = met_by(new_f, all_c.where(F.col("batch_id") < batch_id))
        # A batch's own records are few: broadcast them (after measuring) so
        # the stored buckets are scanned but never shuffled.
        delta = collate_evenly(broadcast_if_small(plain(new_c)), plain(upto_f), countries, spec).unionByName(
            collate_evenly(plain(old_c), broadcast_if_small(plain(new_f)), countries, spec))
        delta.write.mode("overwrite").options(**WRITE_OPTIONS).csv(batch_folder(out_dir, batch_id))

    stream = landed_line_stream(spark, source_dir, max_files_per_trigger)
    return start_batches(stream, step, checkpoint_dir, available_now)


def read_collated_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All output rows of a landed collation stream (batch folders merged)."""
    return read_csv(spark, out_dir, schema=COLLATED_SCHEMA, multi_line=True).select(
        "client_identifier", "email", "country", "bitcoin_address", "credit_card_type")
