"""Projection operators: keep, rename and drop columns.

All of them work on the schema only: they add one projection to the plan,
start no Spark job, and Catalyst folds consecutive projections into one and
prunes unused columns down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from .names import col, duplicates, resolve

RenameEntries = Iterable | Mapping | None


def select_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Keep ``columns`` in list order; ``None`` or an empty list keeps all.

    Names match regardless of case and come out with the table's spelling.
    An unknown name fails at once with Spark's ``AnalysisException``, before
    any row is read.
    """
    if not columns:
        return df
    picked = []
    for name in columns:
        actual = resolve(df.columns, name)
        # An unresolved name is handed to Spark, whose analyzer rejects it.
        picked.append(col(actual if actual is not None else name))
    return df.select(*picked)


def rename_pairs(entries: RenameEntries) -> list[tuple[str, str]]:
    """Normalise rename entries to ordered ``(original, new)`` pairs.

    Accepts a mapping, ``(original, new)`` pairs, dicts or Rows with the keys
    ``original_name`` and ``new_name``.  Entries with a null or empty name on
    either side are skipped, as is a missing entry list.
    """
    if not entries:
        return []
    if isinstance(entries, Mapping):
        entries = list(entries.items())
    pairs = []
    for entry in entries:
        if entry is None:
            continue
        if isinstance(entry, Mapping):
            original, new = entry.get("original_name"), entry.get("new_name")
        elif hasattr(entry, "asDict"):
            row = entry.asDict()
            original, new = row.get("original_name"), row.get("new_name")
        else:
            original, new = entry
        if original and new:
            pairs.append((original, new))
    return pairs


def renamed_names(columns: Sequence[str], entries: RenameEntries) -> list[str]:
    """Column names after applying rename entries one after another.

    Each entry renames every column whose current name equals its original
    name regardless of case, so a later entry can rename what an earlier one
    produced.  Entries naming an absent column change nothing.
    """
    names = list(columns)
    for original, new in rename_pairs(entries):
        wanted = original.lower()
        names = [new if name.lower() == wanted else name for name in names]
    return names


def rename_columns(df: DataFrame, entries: RenameEntries) -> DataFrame:
    """Apply ordered renames in place, keeping positions and values.

    Raises ``ValueError`` before any job runs when the resulting names
    collide, because a duplicated name would make later steps ambiguous.
    """
    names = renamed_names(df.columns, entries)
    if names == list(df.columns):
        return df
    clash = duplicates(names)
    if clash:
        raise ValueError(f"renaming would repeat the column names {clash}")
    return df.toDF(*names)


def rename_by_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename from a ``{old: new}`` mapping, applied in the mapping's order."""
    return rename_columns(df, mapping)


def drop_columns(df: DataFrame, names: Iterable[str] | None) -> DataFrame:
    """Drop the listed columns that exist; absent names are ignored."""
    if not names:
        return df
    doomed = {n.lower() for n in names if n}
    kept = [c for c in df.columns if c.lower() not in doomed]
    if len(kept) == len(df.columns):
        return df
    return df.select(*[col(c) for c in kept])
