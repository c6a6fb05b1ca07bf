"""What each filter of a chain removes, in every order the chain could have.

A document is described by the set of filters it fails.  The filters already
applied form a state of the subset lattice, and applying one more is an edge;
a document is removed at the edges whose filter it fails and whose state holds
none of its failures.  Every order is a path from the empty state to the full
one.  Counting paths forward from the start and backward from the end tells in
how many orders an edge lies, so one sum over weighted edges gives a filter's
removals over all orders (its Shapley value, times the number of orders), and
the steps of a single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def path_counts(filters: int) -> dict[tuple[int, int], int]:
    """In how many orders each edge ``(state, filter)`` lies; states are bit sets."""
    full = (1 << filters) - 1
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return {(state, f): reaching[state] * leaving[state | 1 << f]
            for state in range(full) for f in range(filters) if not state >> f & 1}


def count_failures(docs: DataFrame, failures: dict[str, Column], part: Column, marks: DataFrame) -> DataFrame:
    """``(part, failed, n, *marks)``: documents by the set of filters they fail.

    Bit k of ``failed`` is the k-th of ``failures``; the bit after the last one
    marks texts that a document with a smaller ``doc_id`` holds too, anywhere
    in the table.  Null texts count as empty.  Rows without an id are nobody's
    copies, and rows that repeat an id aren't copies of each other.
    ``marks(doc_id, ...)`` has boolean columns that mark documents of special
    interest, which are counted apart; it should hold an id once.
    """
    names = [name for name in marks.columns if name != "doc_id"]
    bits = sum((F.when(failed, F.lit(1 << bit)).otherwise(0) for bit, failed in enumerate(failures.values())), F.lit(0))
    kind = ("part", "failed", *names)
    # One text may belong to a third of all documents, so copies are counted
    # by partial aggregates and never brought together.
    rows = docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("digest"), "doc_id",
                       part.alias("part"), bits.alias("failed")).join(marks, "doc_id", "left").fillna(False, names)
    texts = (rows.groupBy("digest", *kind, "doc_id").agg(F.count("*").alias("n"))
             .groupBy("digest", *kind).agg(
                 F.sum("n").alias("n"), F.min("doc_id").alias("first"),
                 F.coalesce(F.expr("min_by(n, doc_id) filter (where doc_id is not null)"), F.lit(0)).alias("firsts"),
                 F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed")))
    earliest = F.min("first").over(Window.partitionBy("digest"))
    original = F.col("unnamed") + F.when(F.col("first") == F.col("earliest"), F.col("firsts")).otherwise(0)
    return (texts.withColumn("earliest", earliest).select(*kind, F.explode(F.array(
        F.struct(F.col("failed").alias("all"), original.alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(1 << len(failures))).alias("all"), (F.col("n") - original).alias("n"))
        )).alias("group"))
        .groupBy("part", F.col("group.all").alias("failed")).agg(
            F.sum("group.n").alias("n"),
            *(F.sum(F.when(F.col(name), F.col("group.n")).otherwise(0)).alias(name) for name in names)))


def audit_orders(groups: DataFrame, filters: str, marks: Iterable[str] = ()) -> DataFrame:
    """One row per part, order of the filters and step of that order.

    ``groups(part, failed, n, *marks)`` are those of ``count_failures``;
    ``filters`` names each bit of ``failed`` by a letter.  Every step tells
    how many documents are ``kept`` after it, ``removed`` by it, ``redundant``
    (fail its filter, but were gone before), how many fail its filter only
    (``unique_fails``), ``<mark>_lost`` for every mark, and ``shapley``, the
    filter's removals summed over all orders.  All n! orders are returned,
    so the chain should be short; an empty table gives no rows.
    """
    marks = list(marks)
    paths = path_counts(len(filters))
    edges = F.array(*(F.struct(F.lit(state).alias("state"), F.lit(1 << f).alias("filter"), F.lit(count).alias("paths"))
                      for (state, f), count in paths.items()))
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    alive = F.col("failed").bitwiseAND(F.col("state")) == 0

    def total(column, condition):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))
    removals = (groups.select("*", F.explode(edges).alias("edge")).select(*groups.columns, "edge.*")
                .groupBy("part", "state", "filter", "paths").agg(
                    total("n", alive & ~fails).alias("kept"), total("n", alive & fails).alias("removed"),
                    total("n", ~alive & fails).alias("redundant"),
                    total("n", F.col("failed") == F.col("filter")).alias("unique_fails"),
                    *(total(mark, alive & fails).alias(f"{mark}_lost") for mark in marks))
                .withColumn("shapley", F.sum(F.col("removed") * F.col("paths")).over(
                    Window.partitionBy("part", "filter"))))
    steps = [("".join(filters[f] for f in order), step + 1, sum(1 << f for f in order[:step]), 1 << order[step])
             for order in permutations(range(len(filters))) for step in range(len(filters))]
    return removals.join(groups.sparkSession.createDataFrame(
        steps, "filter_order string, step int, state int, filter int"), ["state", "filter"]).select(
            "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
            *(f"{mark}_lost" for mark in marks), "shapley")
