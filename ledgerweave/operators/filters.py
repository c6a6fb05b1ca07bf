"""Row filters: an exact value-list filter and a SQL predicate filter.

Both are single ``Filter`` nodes that Catalyst pushes into the Parquet scan
(``PushedFilters: [In(country, ...)]``), so row groups whose statistics rule
the values out are never decoded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import col, resolve


def distinct_values(values: Iterable | None) -> list:
    """Non-null values in first-seen order, each once."""
    out: list = []
    for value in values or []:
        if value is not None and value not in out:
            out.append(value)
    return out


def in_values(column: Column, values: Iterable | None) -> Column:
    """Exact membership test; an empty or missing list matches nothing.

    Matching is exact: case, padding and Unicode form count, and a null
    value -- in the column or in the list -- never matches.
    """
    wanted = distinct_values(values)
    if not wanted:
        return F.lit(False)
    return column.isin(wanted)


def filter_in(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly."""
    actual = resolve(df.columns, column) or column
    return df.where(in_values(col(actual), values))


def filter_where(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which the SQL boolean ``predicate`` is true (not false or null)."""
    return df.where(F.expr(predicate))
