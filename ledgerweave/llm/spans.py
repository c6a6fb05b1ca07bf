"""Spans of pattern matches in a text, as built-in Spark expressions.

Positions count code points from 0; ends are exclusive.  Spark can list a
pattern's matches and the gaps between them, but not their positions, so the
positions are summed up from both lengths.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def pattern_spans(text: Column, kind: str, rank: int, pattern: str, hint: str,
                  valid: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost non-overlapping matches of a pattern whose value is valid.

    ``hint`` is a cheap pattern that every text with a match contains; other
    texts are not searched further.  ``rank`` orders kinds at equal starts.
    """
    steps = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.concat(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 F.array(F.lit(None).cast("string"))).alias("hit"))

    def add(state, step):
        start = state["at"] + F.char_length(step["gap"])
        end = start + F.char_length(step["hit"])
        kept = step["hit"].isNotNull()
        if valid is not None:
            kept &= valid(step["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), step["hit"].alias("value")).cast(SPAN)
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(kept, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    return (F.when(text.rlike(hint), F.aggregate(steps, first, add, lambda state: state["spans"]))
            .otherwise(no_spans()))


def described(spans: Column) -> Column:
    """``kind:start:end`` of every span by start, then rank, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    return F.filter(spans, lambda span: ~F.exists(
        others, lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"])))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check of card numbers."""
    def doubled(place):
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        return F.when((F.length(digits) - place) % 2 == 1,
                      2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0),
                       lambda total, place: total + doubled(place)) % 10 == 0
