"""Column-name handling shared by every operator.

Names are matched the way Spark matches them by default: case-insensitively.
Every reference to a column goes through ``col`` so that names holding dots,
spaces or backticks are taken literally instead of being parsed as nested
fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so Spark takes it literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference that survives dots and other odd characters."""
    return F.col(quote(name))


def resolve(columns: Iterable[str], name: str) -> str | None:
    """The actual column matching ``name`` regardless of case, or None."""
    if name is None:
        return None
    wanted = name.lower()
    for actual in columns:
        if actual.lower() == wanted:
            return actual
    return None


def require(df: DataFrame, name: str, role: str = "column") -> str:
    """Resolve ``name`` in ``df`` or raise ``ValueError`` naming the role."""
    actual = resolve(df.columns, name)
    if actual is None:
        raise ValueError(f"{role} {name!r} is not among the columns {df.columns}")
    return actual


def duplicates(names: Iterable[str]) -> list[str]:
    """Names that occur more than once, compared regardless of case."""
    seen: dict[str, int] = {}
    for name in names:
        seen[name.lower()] = seen.get(name.lower(), 0) + 1
    return sorted(n for n, count in seen.items() if count > 1)
