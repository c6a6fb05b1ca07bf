"""The collation spec: which columns to keep, filter, join on, rename, drop.

A spec is plain data.  ``STANDARD_SPEC`` is the marketing collation: client
columns ``id, email, country``, financial columns ``id, btc_a, cc_t``, renames
``id -> client_identifier``, ``btc_a -> bitcoin_address``,
``cc_t -> credit_card_type``, and a drop of ``id`` that runs after the renames
and therefore finds nothing.  Specs can also be read from a table with the
columns of ``SPEC_COLUMNS`` and checked against input schemas before any
data is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import rename_pairs, renamed_names
from ..functions.names import duplicates

SPEC_COLUMNS = ("spec_id", "clients_columns", "financials_columns", "filter_column",
                "join_key", "renames", "drop_columns")

# The marketing collation's configuration: kept columns per input, ordered
# renames, and the columns dropped after renaming.
STANDARD_CLIENT_COLUMNS = ("id", "email", "country")
STANDARD_FINANCIAL_COLUMNS = ("id", "btc_a", "cc_t")
STANDARD_RENAMES = (("id", "client_identifier"), ("btc_a", "bitcoin_address"),
                    ("cc_t", "credit_card_type"))
STANDARD_DROPS = ("id",)
# The countries of the marketing extract.
MARKETING_COUNTRIES = ("Netherlands", "United Kingdom")

# Problems reported by ``spec_problems``, in the order they are checked.
PROBLEMS = ("unknown_client_column", "unknown_financial_column", "filter_not_kept",
            "key_not_kept", "shared_column", "name_collision")


@dataclass(frozen=True)
class CollationSpec:
    """What to keep, filter, join on, rename and drop.

    ``None`` or an empty column list keeps every column of that input.
    Renames apply in order; entries with an empty name or an absent source
    are skipped.  Drops run after the renames and ignore absent names.
    """

    clients_columns: tuple[str, ...] | None = STANDARD_CLIENT_COLUMNS
    financials_columns: tuple[str, ...] | None = STANDARD_FINANCIAL_COLUMNS
    filter_column: str = "country"
    join_key: str = "id"
    renames: tuple[tuple[str, str], ...] = STANDARD_RENAMES
    drop_columns: tuple[str, ...] = STANDARD_DROPS
    spec_id: int | None = field(default=None, compare=False)

    @classmethod
    def from_dict(cls, data: dict) -> "CollationSpec":
        """Build a spec from a row of a spec table or an equivalent dict."""
        def names(value):
            return tuple(value) if value else None
        return cls(
            clients_columns=names(data.get("clients_columns")),
            financials_columns=names(data.get("financials_columns")),
            filter_column=data.get("filter_column") or "country",
            join_key=data.get("join_key") or "id",
            renames=tuple(rename_pairs(data.get("renames") or data.get("renamed_columns"))),
            drop_columns=tuple(n for n in (data.get("drop_columns") or ()) if n),
            spec_id=data.get("spec_id"),
        )

    def kept(self, client_columns: Sequence[str], financial_columns: Sequence[str]
             ) -> tuple[list[str], list[str]]:
        """The kept column names of each input (all columns for an empty list).
        A null name is an empty one, which no input has."""
        return ([name or "" for name in self.clients_columns or client_columns],
                [name or "" for name in self.financials_columns or financial_columns])

    def problems(self, client_columns: Sequence[str], financial_columns: Sequence[str]
                 ) -> list[str]:
        """Problems of this spec against the two inputs' column names.

        Pure schema work, so a spec is checked before any data is read.
        """
        found = []
        client_lower = {c.lower() for c in client_columns}
        financial_lower = {c.lower() for c in financial_columns}
        kept_c, kept_f = self.kept(client_columns, financial_columns)
        kept_c_lower = [c.lower() for c in kept_c]
        kept_f_lower = [c.lower() for c in kept_f]
        key = self.join_key.lower()
        if any(c not in client_lower for c in kept_c_lower):
            found.append("unknown_client_column")
        if any(c not in financial_lower for c in kept_f_lower):
            found.append("unknown_financial_column")
        if self.filter_column.lower() not in kept_c_lower:
            found.append("filter_not_kept")
        if key not in kept_c_lower or key not in kept_f_lower:
            found.append("key_not_kept")
        if (set(kept_c_lower) & set(kept_f_lower)) - {key}:
            found.append("shared_column")
        joined = kept_c + [c for c in kept_f if c.lower() != key]
        if duplicates(renamed_names(joined, self.renames)):
            found.append("name_collision")
        return found


STANDARD_SPEC = CollationSpec(spec_id=1)


def load_spec(specs: DataFrame, spec_id: int) -> CollationSpec:
    """Fetch one spec row from a spec table (a handful of rows) to the driver."""
    rows = specs.where(F.col("spec_id") == F.lit(spec_id)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one spec with spec_id {spec_id}, found {len(rows)}")
    return CollationSpec.from_dict(rows[0].asDict(recursive=True))
