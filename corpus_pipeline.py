"""From raw documents to training tokens, in five steps.

``STAGES`` lists them in order; each takes ``(spark, docs, tables_dir)`` and
works on everything the one before it kept.  All but the last return the
columns of ``documents``.  ``run`` applies them to the table, writing each
result as Parquet under the shared checkpoint folder, so that a lost executor
never sends the work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerweave.llm import decontamination, pieces, pii, queries, simhash, toxicity
from ledgerweave.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below the toxicity threshold.  Texts that are null or
    empty hold no toxic words and stay."""
    model = queries.toxicity_model(spark, tables_dir, docs)
    return toxicity.keep_below(docs, model, queries.TOXIC_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first row of each group of near duplicates.  Rows are numbered and
    written first, so that ids may be null or repeat."""
    number, folder = f"row_of_{'_'.join(docs.columns)}", work_folder(spark, "numbered")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), words=4, max_distance=4)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(number))
    return rows.join(later, number, "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets and
    ``n_chars`` counted anew where that changed a text."""
    return pii.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, bounds, decoded_equal)`` of every document, with
    the bytes each token covers; null and empty texts have no tokens."""
    return pieces.encode(docs, queries.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
