"""Connected components of a link table, computed by Spark alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import saved


def join_evenly(rows: DataFrame, per_key: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``per_key(key, n, ...)``, which has one row for each
    key and the number of rows ``n`` that hold it.

    Keys that would fill more than a task of their own are met by broadcast,
    where they lie: of ``total`` rows there are fewer such keys than shuffle
    partitions.  All other rows are shuffled.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(per_key.where(F.col("n") > total / partitions))
    cold = rows.join(hot.select(key), key, "left_anti").join(per_key.where(F.col("n") <= total / partitions), key)
    return rows.join(hot, key).drop("n").union(cold.drop("n"))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the
    smallest node that can be reached.

    Alternates two regroupings until nothing changes: each node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones
    are.  Links only ever point to smaller nodes, so every component ends as
    a star, after about log(n) rounds.  Neither step gathers a node's
    neighbours: the smallest one is a partial aggregate, joined back evenly,
    so one giant component stays spread over all tasks.
    """
    def checksum(frame):
        return frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct())
    state = checksum(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"), F.count_if(F.col("b") > F.col("a")).alias("n"))
        least = least.select("a", F.least("a", "m").alias("m"), "n")
        large = saved(join_evenly(links.select(F.col("b").alias("a"), F.col("a").alias("b")), least, "a", state[0])
                      .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        links = saved(join_evenly(large, least, "a", state[0]).select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct())
        previous, state = state, checksum(links)
        if state == previous:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
