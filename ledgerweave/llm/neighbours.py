"""Approximate nearest neighbours over learned partitions.

The index is fitted on a repeatable sample of at most ``SAMPLE_ROWS`` vectors:
their exact neighbour graph is cut into parts of equal size such that few
neighbours are separated, and a small classifier learns which part a vector
belongs to.  The classifier then places every row, and routes each query to
its most probable parts, whose rows are ranked exactly.  How many parts that
takes depends on the data: few where vectors cluster, most of them where they
don't.  It is measured on sampled vectors that the classifier wasn't fitted
to, as the number that holds ``TARGET_RECALL`` of their nearest neighbours.

Rows travel in packed blocks, so the join of queries and rows on their part
has one row per pair of blocks, and a part that holds many rows is many
blocks.  Scores are summed component by component in double precision, so
equal vectors always score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import saved

SAMPLE_ROWS = 8192
#: At most so many parts, each learned from at least ``PART_SAMPLE`` sampled vectors.  The
#: number doesn't follow the index's size, so the candidates of a query don't either.
MAX_PARTS = 32
PART_SAMPLE = 200
GRAPH_NEIGHBOURS = 10
HIDDEN = 128
TARGET_RECALL = 0.95
BLOCK_QUERIES = 8192
#: Rows packed by one task, so that blocks are as large however finely the input is split.
TASK_ROWS = 16384
HELD_ROWS = 2_000_000


class Router(NamedTuple):
    """A classifier with one hidden layer, vector to parts, and how many of
    the most probable parts a query needs."""
    first: np.ndarray
    second: np.ndarray
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        inputs = np.hstack([vectors / np.maximum(norms, 1e-300), np.ones((len(vectors), 1))])
        return np.hstack([np.tanh(inputs @ self.first), inputs]) @ self.second


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """The indices of each vector's nearest others, by inner product."""
    found = []
    for first in range(0, len(vectors), 1024):
        scores = vectors[first:first + 1024] @ vectors.T
        scores[np.arange(len(scores)), first + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into parts of (nearly) equal size with few cut edges.

    Starts from median splits along principal directions; then every vector
    asks for the part most of its neighbours are in, and the strongest
    requests are met while a part has room.
    """
    labels = np.zeros(len(vectors), dtype=np.int64)
    size = 1
    while size < parts:
        for part in range(size):
            mine = np.flatnonzero(labels == part)
            inside = vectors[mine] - vectors[mine].mean(axis=0)
            along = inside @ np.linalg.svd(inside.T @ inside)[0][:, 0]
            labels[mine[np.argsort(along, kind="stable")[len(mine) // 2:]]] += size
        size *= 2
    room = int(np.ceil(1.1 * len(vectors) / parts))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        for column in graph.T:
            np.add.at(votes, (np.arange(len(vectors)), labels[column]), 1)
            np.add.at(votes, (column, labels), 1)
        wanted = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), labels]
        sizes = np.bincount(labels, minlength=parts)
        for row in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[wanted[row]] < room:
                sizes[labels[row]] -= 1
                sizes[wanted[row]] += 1
                labels[row] = wanted[row]
    return labels


def train_router(vectors: np.ndarray, targets: np.ndarray, epochs: int = 40, batch: int = 256,
                 seed: int = 11) -> Router:
    """Fit the classifier to target distributions over parts (Adam)."""
    rng = np.random.default_rng(seed)
    width = vectors.shape[1] + 1
    weights = [rng.normal(0, 1 / np.sqrt(width), (width, HIDDEN)), np.zeros((HIDDEN + width, targets.shape[1]))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    inputs = np.hstack([vectors, np.ones((len(vectors), 1))])
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(inputs))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            hidden = np.tanh(inputs[rows] @ weights[0])
            joined = np.hstack([hidden, inputs[rows]])
            logits = joined @ weights[1]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            slope = (odds / odds.sum(axis=1, keepdims=True) - targets[rows]) / len(rows)
            back = (slope @ weights[1][:HIDDEN].T) * (1 - hidden ** 2)
            step += 1
            for weight, moment, gradient in zip(weights, moments, (inputs[rows].T @ back, joined.T @ slope)):
                moment[0] = 0.9 * moment[0] + 0.1 * gradient
                moment[1] = 0.99 * moment[1] + 0.01 * gradient ** 2
                weight -= 0.01 * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-8)
    return Router(*weights)


def fit(sample: np.ndarray) -> Router:
    """Fit as many parts as the distinct vectors of the sample can teach."""
    vectors = np.unique(sample, axis=0)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    parts = 1
    while 2 * parts <= MAX_PARTS and 2 * parts * PART_SAMPLE <= len(vectors):
        parts *= 2
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, HIDDEN)), np.zeros((HIDDEN + sample.shape[1] + 1, 1)))
    vectors = vectors[np.random.default_rng(5).permutation(len(vectors))]
    tests, vectors = np.split(vectors, [len(vectors) // 8])
    graph = neighbour_graph(vectors, GRAPH_NEIGHBOURS)
    labels = balanced_parts(vectors, graph, parts)
    targets = np.zeros((len(vectors), parts))
    targets[np.arange(len(vectors)), labels] = GRAPH_NEIGHBOURS
    for column in graph.T:
        np.add.at(targets, (np.arange(len(vectors)), labels[column]), 1)
    router = train_router(vectors, targets / targets.sum(axis=1, keepdims=True))
    placed = router.scores(vectors).argmax(axis=1)
    nearest = placed[np.argsort(-(tests @ vectors.T), axis=1)[:, :GRAPH_NEIGHBOURS]]
    order = np.argsort(np.argsort(-router.scores(tests), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(order, nearest, axis=1).ravel())
    return router._replace(probes=1 + int(needed[int(TARGET_RECALL * (len(needed) - 1))]))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(batch.num_rows, -1)


def _pack_batches(router, route: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block per batch and part: ids in order, and their vectors.  Rows go
    to their most probable part, queries to all that they are routed to."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors, ids = _vectors(batch), batch.column("vec_id").to_numpy()
        scores = router.value.scores(vectors)
        chosen = np.argsort(-scores, axis=1, kind="stable")[:, :router.value.probes if route else 1]
        parts, keys, data = [], [], []
        for part in np.unique(chosen):
            mine = np.flatnonzero((chosen == part).any(axis=1))
            mine = mine[np.argsort(ids[mine], kind="stable")]
            parts.append(part)
            keys.append(ids[mine].astype(np.int64).tobytes())
            data.append(vectors[mine].tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), pa.array(keys, pa.binary()), pa.array(data, pa.binary())],
            names=["part", "ids", "vectors"])


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:, :count]
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)


def _rank_batches(count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

    def flush():
        for queries, (ids, scores) in held.items():
            rows = np.repeat(np.frombuffer(queries, np.int64), ids.shape[1])
            real = np.isfinite(scores.ravel())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[real]), pa.array(ids.ravel()[real]), pa.array(scores.ravel()[real])],
                names=["query_id", "vec_id", "score"])
        held.clear()

    for batch in batches:
        for queries, asked, ids, vectors in zip(*(batch.column(name) for name in
                                                  ("queries", "asked", "ids", "vectors"))):
            queries, ids = queries.as_py(), np.frombuffer(ids.as_py(), np.int64)
            own = np.frombuffer(queries, np.int64)
            left = np.frombuffer(asked.as_py()).reshape(len(own), -1)
            right = np.frombuffer(vectors.as_py()).reshape(len(ids), -1).T.copy()
            found = []
            for first in range(0, len(own), 64):
                scores = np.zeros((len(left[first:first + 64]), len(ids)))
                for component, values in enumerate(right):
                    scores += left[first:first + 64, component, None] * values
                scores[own[first:first + 64, None] == ids] = -np.inf
                # Ids are in order, so a stable sort breaks ties rightly.
                order = np.argsort(-scores, axis=1, kind="stable")[:, :count]
                found.append((ids[order], np.take_along_axis(scores, order, axis=1)))
            new = tuple(np.concatenate(columns) for columns in zip(*found))
            if queries in held:
                new = best(*(np.hstack(pair) for pair in zip(held[queries], new)), count)
            held[queries] = new
            if sum(ids.size for ids, _ in held.values()) > HELD_ROWS:
                yield from flush()
    yield from flush()


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite, nonzero vector of the table's usual length."""
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = clean.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return clean.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def search(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest rows of
    ``vectors(vec_id, embedding)`` found for each row of ``queries`` by inner
    product, without the query's own id; ties go to the smaller id.

    Null, zero and non-finite vectors, and those of an unusual length, take no
    part.  Of rows that repeat an id with the same vector, one counts.
    """
    spark = vectors.sparkSession
    rows, asked = saved(usable(vectors).distinct()), saved(usable(queries).distinct())
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = rows.count()
    router = spark.sparkContext.broadcast(fit(np.stack(sample.embedding.to_numpy())))
    packed = "part int, ids binary, vectors binary"
    blocks = rows.coalesce(-(-size // TASK_ROWS)).mapInArrow(partial(_pack_batches, router, False), packed)
    few = max(1, -(-asked.count() // BLOCK_QUERIES))
    questions = (asked.coalesce(few).mapInArrow(partial(_pack_batches, router, True), packed)
                 .select("part", F.col("ids").alias("queries"), F.col("vectors").alias("asked")))
    found = blocks.join(questions, "part").select("queries", "asked", "ids", "vectors").mapInArrow(
        partial(_rank_batches, count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
