"""The training-data operators applied to a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads its whole table and
returns one row per document, page or query vector.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, filteraudit, language, neighbours, passages, pieces, pii, repeats, secrets, simhash,
               toxicity, urls)

#: A document is taken for toxic from this score on.
TOXIC_SCORE = 0.7

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word
    shingles, fingerprints linked at four or fewer differing bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words=4, max_distance=4)


def _fold(parts: int):
    """Which of ``parts`` folds a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A model of ``labels.toxic``, learned without the documents of fold 1."""
    labels = _table(spark, tables_dir, "labels").where(_fold(3) != 1)
    return toxicity.train(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw those held out."""
    docs = _table(spark, tables_dir, "documents")
    scores = toxicity.score(docs, toxicity_model(spark, tables_dir, docs))
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def piece_model(folder: str | None = None) -> bytes:
    """The subword model, from a folder that defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with hashes of its ids, of the bytes each
    token covers and of the decoded text."""
    return pieces.piece_digests(_table(spark, tables_dir, "documents"), piece_model())


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: each document is a repository, each
    source an owner."""
    return secrets.secret_report(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep every page, by its URL alone."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), count=20)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is, by a model that never saw fold 1 of 5."""
    docs = _table(spark, tables_dir, "documents")
    return language.score_texts(docs, _fold(5) != 1).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"),
                                      _table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without long strings seen earlier."""
    return repeats.without_repeats(_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words seen earlier."""
    found = passages.without_repeated_passages(_table(spark, tables_dir, "documents"), length=20)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove, language by language, in every order:
    A few words, B repetitive words, C capitals, D markup characters, E copies."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    failures = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]")}
    labels = (_table(spark, tables_dir, "labels").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    groups = filteraudit.count_failures(
        _table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), failures,
        F.coalesce("lang", F.lit("")), labels)
    return filteraudit.audit_orders(groups, "ABCDE", ("good", "toxic"))
