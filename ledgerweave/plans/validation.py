"""Check stored collation specs against the input schemas, as Spark work.

The check runs as array expressions over the spec table, so a table of any
number of specs is checked in one pass without bringing it to the driver.
Only the two inputs' column names -- schema metadata -- enter the plan as
literals.  The rules are those of ``CollationSpec.problems``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spec import PROBLEMS


def _lower_all(names: Column) -> Column:
    return F.transform(names, lambda n: F.lower(n))


def _kept(listed: Column, all_columns: Sequence[str]) -> Column:
    everything = F.array(*[F.lit(c) for c in all_columns]).cast("array<string>")
    return F.when(listed.isNull() | (F.size(listed) == 0), everything).otherwise(listed)


def _apply_renames(names: Column, renames: Column) -> Column:
    """Fold the rename entries over the name list, in order."""
    entries = F.coalesce(renames, F.array().cast(
        "array<struct<original_name:string,new_name:string>>"))

    def step(acc, entry):
        original, new = entry["original_name"], entry["new_name"]
        usable = (F.coalesce(original, F.lit("")) != "") & (F.coalesce(new, F.lit("")) != "")
        renamed = F.transform(acc, lambda n: F.when(F.lower(n) == F.lower(original), new)
                              .otherwise(n))
        return F.when(usable, renamed).otherwise(acc)

    return F.aggregate(entries, names, step)


def validate_specs(specs: DataFrame, client_columns: Sequence[str],
                   financial_columns: Sequence[str]) -> DataFrame:
    """One row per spec: ``spec_id``, ``is_valid`` and the ordered ``problems``."""
    client_lower = F.array(*[F.lit(c.lower()) for c in client_columns])
    financial_lower = F.array(*[F.lit(c.lower()) for c in financial_columns])
    kept_c = _kept(F.col("clients_columns"), client_columns)
    kept_f = _kept(F.col("financials_columns"), financial_columns)
    kept_c_lower = _lower_all(kept_c)
    kept_f_lower = _lower_all(kept_f)
    key = F.lower(F.col("join_key"))

    def unknown(kept_lower, known):
        return F.exists(kept_lower, lambda n: ~F.coalesce(F.array_contains(known, n), F.lit(False)))

    joined = F.concat(kept_c, F.filter(kept_f, lambda n: F.lower(n) != key))
    renamed = _lower_all(_apply_renames(joined, F.col("renames")))
    checks = {
        "unknown_client_column": unknown(kept_c_lower, client_lower),
        "unknown_financial_column": unknown(kept_f_lower, financial_lower),
        "filter_not_kept": ~F.array_contains(kept_c_lower, F.lower(F.col("filter_column"))),
        "key_not_kept": ~(F.array_contains(kept_c_lower, key) & F.array_contains(kept_f_lower, key)),
        "shared_column": F.exists(kept_c_lower, lambda n: (n != key)
                                  & F.array_contains(kept_f_lower, n)),
        "name_collision": F.size(F.array_distinct(renamed)) < F.size(renamed),
    }
    flags = [F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in PROBLEMS]
    problems = F.filter(F.array(*flags), lambda p: p.isNotNull())
    return (specs.select(F.col("spec_id"), problems.alias("problems"))
            .select("spec_id", (F.size("problems") == 0).alias("is_valid"), "problems"))
