"""Inner equi-join on one named key, with guards and skew handling.

The join never checks key uniqueness: m left rows and n right rows sharing a
key give m*n rows, and null keys never match.  The key appears once in the
result, followed by nothing else from the right side but its other columns.

Skew.  One client (the house account) can own a large share of the financial
records.  With adaptive execution on, Spark splits an oversized join
partition into several tasks at run time and replicates the matching slice of
the other side, which is the cheapest fix because it needs no extra pass.
``join_on(..., hot_keys=[...])`` is the explicit alternative for sessions
without adaptive skew handling: the rows of the named keys are joined apart
from the rest, the small side of them broadcast once its size is
measured, or salted across many tasks when it is too large to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import col, duplicates, require

# Number of tasks a hot key is spread over when its small side is too big
# to broadcast.
DEFAULT_SALT_BUCKETS = 64
# Largest measured size, in bytes, of a side that is broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.StringType):
        return "text"
    if isinstance(data_type, T.NumericType):
        return "number"
    return data_type.simpleString()


def check_join(left: DataFrame, right: DataFrame, key: str) -> tuple[str, str]:
    """Validate a join before it runs and return the actual key names.

    Raises ``ValueError`` when the key is missing on a side, when one key is
    text and the other a number (Spark would cast and fail or drop rows at
    run time), or when the sides share a non-key column name.
    """
    left_key = require(left, key, "join key")
    right_key = require(right, key, "join key")
    left_kind = _kind(left.schema[left_key].dataType)
    right_kind = _kind(right.schema[right_key].dataType)
    if left_kind != right_kind:
        raise ValueError(
            f"join key {key!r} is {left_kind} on the left and {right_kind} on the right")
    shared = sorted(
        {c.lower() for c in left.columns if c.lower() != key.lower()}
        & {c.lower() for c in right.columns if c.lower() != key.lower()})
    if shared:
        raise ValueError(f"both sides hold the non-key columns {shared}")
    clash = duplicates(left.columns) + duplicates(right.columns)
    if clash:
        raise ValueError(f"an input repeats the column names {clash}")
    return left_key, right_key


def _plain_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                extra_keys: Sequence[str] = ()) -> DataFrame:
    """Using-join on the key, then restore the left column order."""
    if right_key != left_key:
        right = right.withColumnRenamed(right_key, left_key)
    hidden = {left_key, *extra_keys}
    left_cols = [c for c in left.columns if c not in extra_keys]
    right_cols = [c for c in right.columns if c not in hidden]
    joined = left.join(right, on=[left_key, *extra_keys], how="inner")
    return joined.select(*[col(c) for c in left_cols], *[col(c) for c in right_cols])


def join_on(left: DataFrame, right: DataFrame, key: str = "id",
            hot_keys: Sequence | None = None,
            salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Inner join on ``key``: left columns in order, then right non-key columns.

    ``hot_keys`` optionally names keys known to be heavy on the right side;
    see the module notes.
    """
    left_key, right_key = check_join(left, right, key)
    if not hot_keys:
        return _plain_join(left, right, left_key, right_key)
    hot = [k for k in dict.fromkeys(hot_keys) if k is not None]
    left_hot = left.where(col(left_key).isin(hot))
    right_hot = right.where(col(right_key).isin(hot))
    # isin is null for a null key, so null keys fall in neither part, as in
    # an inner join.
    cold = _plain_join(left.where(~col(left_key).isin(hot)),
                       right.where(~col(right_key).isin(hot)), left_key, right_key)
    if measured_bytes(left_hot) <= MAX_BROADCAST_BYTES:
        warm = _plain_join(F.broadcast(left_hot), right_hot, left_key, right_key)
    else:
        warm = salted_join(left_hot, right_hot, left_key, right_key, salt_buckets)
    return cold.unionByName(warm)


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                buckets: int) -> DataFrame:
    """Join spreading each key over ``buckets`` tasks.

    Right rows are dealt out by their position in the input, so rows that are
    equal spread too.  A retried task gives the same positions when ``right``
    comes from files; checkpoint other inputs first.  Left rows are copied
    once per salt value.
    """
    buckets = max(1, int(buckets))
    salt = F.monotonically_increasing_id() % buckets
    right_salted = right.withColumn("__salt", salt.cast("int"))
    left_salted = left.withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return _plain_join(left_salted, right_salted, left_key, right_key, extra_keys=("__salt",))


def find_hot_keys(df: DataFrame, key: str, min_share: float = 0.05) -> list:
    """Non-null keys holding at least ``min_share`` of the rows.

    At most ``1 / min_share`` keys can qualify, so the list brought to the
    driver is bounded whatever the table size.  Costs one count and one
    partially aggregated pass over the key column.
    """
    actual = require(df, key, "key")
    total = df.count()
    if total == 0:
        return []
    threshold = max(1, math.ceil(total * min_share))
    counts = (df.where(col(actual).isNotNull()).groupBy(col(actual).alias("k")).count()
              .where(F.col("count") >= threshold))
    return [row["k"] for row in counts.select("k").collect()]


def _value_bytes(field: T.StructField):
    """An upper-bound expression for the bytes one value of ``field`` takes."""
    c = col(field.name)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
    if isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType,
                                                                 T.StringType):
        return F.coalesce(F.aggregate(c, F.lit(0).cast("bigint"),
                                      lambda acc, x: acc + F.coalesce(F.octet_length(x), F.lit(0))
                                      + F.lit(8)), F.lit(0)) + F.lit(16)
    return F.lit(16)


def measured_bytes(df: DataFrame) -> int:
    """Rows and string contents of ``df`` in bytes, measured by one aggregate job.

    Meant for small dimension tables (campaign requests and the like); the
    figure bounds the table's broadcast size up to per-row overheads.
    """
    per_row = F.lit(16)
    for field in df.schema.fields:
        per_row = per_row + _value_bytes(field)
    total = df.agg(F.sum(per_row).alias("bytes")).first()["bytes"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES,
                       bound: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when its measured size is at most ``max_bytes``.

    The size is measured, not estimated, so the broadcast side is bounded
    whatever the session's broadcast settings; larger inputs are returned
    unmarked and joined by shuffling.  ``bound`` is an optional cheaper
    DataFrame at least as large as ``df`` (for example ``df`` before a
    ``distinct``) to measure instead.
    """
    measured = measured_bytes(df if bound is None else bound)
    return F.broadcast(df) if measured <= max_bytes else df
