"""Audit aggregates: stage counts, previews and join-key profiles.

Every count here is exact and computed from per-key partial aggregates, so a
key that owns a third of a table is reduced on the map side before anything
is shuffled; no join fans out rows just to count them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import col, require
from .filters import in_values


def _key_counts(df: DataFrame, key: str, name: str, flag=None, flag_name: str = "") -> DataFrame:
    """Rows per key value (null keys form one group), optionally also flagged rows."""
    aggs = [F.count(F.lit(1)).alias(name)]
    if flag is not None:
        aggs.append(F.count_if(flag).alias(flag_name))
    return df.groupBy(col(key).alias("__key")).agg(*aggs)


def collation_counts(clients: DataFrame, financials: DataFrame, countries: Iterable | None,
                     filter_column: str = "country", key: str = "id") -> DataFrame:
    """Row counts of the four collation stages in one Spark job.

    Returns ``(stage, row_count)`` rows for ``clients``, ``financials``,
    ``filtered`` (clients whose filter column equals a listed value) and
    ``joined`` (rows of the inner join of the filtered clients with the
    financial records).  ``joined`` is the sum over keys of filtered-client
    rows times financial rows, computed from per-key counts, so the join is
    never materialised.
    """
    ckey = require(clients, key, "join key")
    fkey = require(financials, key, "join key")
    fcol = require(clients, filter_column, "filter column")
    left = _key_counts(clients, ckey, "m", in_values(col(fcol), countries), "m_filtered")
    right = _key_counts(financials, fkey, "n")
    # A full outer join of one row per key and side: null keys stay unmatched
    # on their own side, exactly as in the inner join being counted.
    both = left.join(right, left["__key"] == right["__key"], "full_outer")
    totals = both.agg(
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("clients"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("financials"),
        F.coalesce(F.sum("m_filtered"), F.lit(0)).cast("bigint").alias("filtered"),
        F.coalesce(F.sum(F.col("m_filtered") * F.col("n")), F.lit(0)).cast("bigint").alias("joined"),
    )
    return totals.select(F.expr(
        "stack(4, 'clients', clients, 'financials', financials, "
        "'filtered', filtered, 'joined', joined) AS (stage, row_count)"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows as a DataFrame; nothing is printed.

    Without ``order_by`` the rows are whichever come first (cheap; Spark
    stops reading early).  With it, the first ``n`` in ascending order with
    nulls first, which Spark computes as a per-partition top-n and a merge.
    """
    if not order_by:
        return df.limit(n)
    return df.orderBy(*[col(c).asc_nulls_first() for c in order_by]).limit(n)


def key_profile(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Nulls, distinct values, repeats and the heaviest value of a key column."""
    actual = require(df, key, "key")
    per_key = df.groupBy(col(actual).alias("__key")).agg(F.count(F.lit(1)).alias("rows"))
    present = F.col("__key").isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(~present, F.col("rows"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count_if(present).cast("bigint").alias("distinct_ids"),
        F.count_if(present & (F.col("rows") >= 2)).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.max(F.when(present, F.col("rows"))), F.lit(0)).cast("bigint")
        .alias("max_rows_per_id"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def join_fanout(left: DataFrame, right: DataFrame, key: str = "id") -> DataFrame:
    """Per non-null key present on both sides: rows on each side and their product."""
    lkey, rkey = require(left, key, "join key"), require(right, key, "join key")
    lc = left.where(col(lkey).isNotNull()).groupBy(col(lkey).alias(key)).agg(
        F.count(F.lit(1)).alias("client_rows"))
    rc = right.where(col(rkey).isNotNull()).groupBy(col(rkey).alias(key)).agg(
        F.count(F.lit(1)).alias("financial_rows"))
    return (lc.join(rc, key, "inner")
            .select(col(key), "client_rows", "financial_rows",
                    (F.col("client_rows") * F.col("financial_rows")).alias("joined_rows")))


def unmatched_keys(right: DataFrame, left: DataFrame, key: str = "id",
                   count_name: str = "financial_rows") -> DataFrame:
    """Right-side keys the inner join loses, with their row counts.

    One row per non-null right key absent from the left side, plus one row
    for the null key when the right side has null keys.
    """
    rkey, lkey = require(right, key, "join key"), require(left, key, "join key")
    per_key = right.groupBy(col(rkey).alias(key)).agg(F.count(F.lit(1)).alias(count_name))
    left_keys = left.where(col(lkey).isNotNull()).select(col(lkey).alias(key)).distinct()
    # Null keys never equal anything, so the null group survives the anti join.
    return per_key.join(left_keys, key, "left_anti")
