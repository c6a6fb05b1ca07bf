"""Language-model scores from a hashed maximum-entropy model.

The model predicts a token in two steps.  The next token's class is a softmax
over n-gram and skip features of the two tokens before it: the last class, the
class before that (skipping one), and both together.  Within its class
a token has its smoothed share of the class's count.  The most frequent words
have a class each; other words are classed by their last letters.

Pairs of neighbouring words are features too.  Their table grows with the
corpus: every pair that training saw twice or more takes its discounted share of
what followed its first word, and what is left there goes by the classes, so the
chances after a word still add up to one.

Counts cover every training text.  The weights are fitted to the counts of
class triples, a table bounded by the number of classes, by gradient updates:
each round Spark's tasks return the gradient of their share of the contexts.
Words with at least ``HEAD_SHARE`` of all tokens come from a table that each
task holds (at most ``1 / HEAD_SHARE`` entries), and so do pairs of such words
with at least ``PAIR_SHARE``; the other ones, none of which is frequent, are
joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import saved
from .passages import bit_filter, maybe_in
from .textarrays import LOWER, column_types, mix, span_hashes, text_slices, word_spans

CLASSES = 128
FREQUENT_WORDS = 62
END_CLASS, START_CLASS = 62, 63
END = np.uint64(0x656E64)
#: Rows of the weight table: bias, last class, skipped class, pair of both.
FEATURES = 1 + 2 * CLASSES + CLASSES ** 2
HEAD_SHARE = 5e-7
PAIR_SHARE = 2e-7
#: What each counted pair gives up for the pairs that training never saw.
DISCOUNT = 0.75
#: Pairs are numbered by their words' places in the table of frequent words.
PAIR_BITS = 21
ROUNDS = 8
#: The table of class triples is bounded, and so is the number of its parts.
GRADIENT_PARTS = 8


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and word class of every token, with an end token after each text's
    words, and how many tokens lie before each text."""
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets)
    count = len(offsets) - 1
    place = np.arange(len(starts)) + np.repeat(np.arange(count), np.diff(bounds))
    hashes = np.full(len(starts) + count, END, dtype=np.uint64)
    hashes[place] = span_hashes(data, starts, ends)
    last, before = data[ends - 1].astype(np.uint64), data[np.maximum(ends - 2, starts)].astype(np.uint64)
    classes = np.full(len(hashes), END_CLASS, dtype=np.int64)
    classes[place] = 64 + (mix(last * np.uint64(256) + before) % np.uint64(CLASSES - 64)).astype(np.int64)
    return hashes, classes, bounds + np.arange(count + 1)


def lookup(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(values), -1)
    found = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[found] == values, found, -1)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for _, data, offsets in text_slices(iter([batch])):
            hashes, classes, _ = tokens(data, offsets)
            words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            parts.append((words, classes[first], counts))
        if not parts:
            continue
        words, classes, counts = (np.concatenate(column) for column in zip(*parts))
        merged, first, where = np.unique(words, return_index=True, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(merged.view(np.int64)), pa.array(classes[first].astype(np.int32)),
             pa.array(np.bincount(where, counts).astype(np.int64))], names=["word", "class", "n"])


class Classes(NamedTuple):
    """The words that have a class of their own, by hash."""
    words: np.ndarray
    numbers: np.ndarray

    def refine(self, hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        found = lookup(self.words, hashes)
        return np.where(found >= 0, self.numbers[found], classes) if len(self.words) else classes


def contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each token, the classes of the two before it as one number."""
    last, skipped = np.roll(classes, 1), np.roll(classes, 2)
    heads = bounds[:-1]
    last[heads] = skipped[heads] = START_CLASS
    second = heads[np.diff(bounds) > 1] + 1
    skipped[second] = START_CLASS
    return last * CLASSES + skipped


def _triple_batches(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES ** 3, dtype=np.int64)
    for _, data, offsets in text_slices(batches):
        hashes, classes, bounds = tokens(data, offsets)
        classes = shared.value.refine(hashes, classes)
        triples, seen = np.unique(contexts(classes, bounds) * CLASSES + classes, return_counts=True)
        counts[triples] += seen
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used // CLASSES), pa.array((used % CLASSES).astype(np.int32)),
                                      pa.array(counts[used])], names=["context", "class", "n"])


def features(context: np.ndarray) -> np.ndarray:
    """Rows of the weight table that a context switches on: bias, last class,
    skipped class, and the pair of both."""
    last, skipped = context // CLASSES, context % CLASSES
    return np.stack([np.zeros_like(context), 1 + last, 1 + CLASSES + skipped, 1 + 2 * CLASSES + context])


def class_chances(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Log probability of every class in each context."""
    logits = weights[features(context)].sum(axis=0)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _gradient_rows(slope: np.ndarray, curve: np.ndarray) -> pa.RecordBatch:
    """The rows of a gradient that aren't zero, one per feature."""
    used = np.flatnonzero(curve.any(axis=1))
    packed = [pa.array([row.tobytes() for row in part[used].astype(np.float32)], pa.binary())
              for part in (slope, curve)]
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *packed], names=["feature", "slope", "curve"])


def _add_gradient(slope: np.ndarray, curve: np.ndarray, rows: pa.RecordBatch) -> None:
    used = rows.column("feature").to_numpy()
    for total, name in ((slope, "slope"), (curve, "curve")):
        np.add.at(total, used, np.frombuffer(b"".join(rows.column(name).to_pylist()), np.float32)
                  .reshape(-1, CLASSES))


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the gradients of all tasks for the features dealt to this one."""
    slope, curve = np.zeros((FEATURES, CLASSES)), np.zeros((FEATURES, CLASSES))
    for batch in batches:
        _add_gradient(slope, curve, batch)
    yield _gradient_rows(slope, curve)


def _gradient_batches(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slope and curvature of the log-likelihood of this task's contexts."""
    columns = [(b.column("context").to_numpy(), b.column("class").to_numpy(), b.column("n").to_numpy())
               for b in batches if b.num_rows]
    if not columns:
        return
    context, classes, counts = (np.concatenate(column) for column in zip(*columns))
    found, where = np.unique(context, return_inverse=True)
    weights = shared.value
    slope, curve = np.zeros(weights.shape), np.zeros(weights.shape)
    for first in range(0, len(found), 2048):
        part = found[first:first + 2048]
        mine = (where >= first) & (where < first + len(part))
        seen = np.zeros((len(part), CLASSES))
        seen[where[mine] - first, classes[mine]] = counts[mine]
        chance = np.exp(class_chances(weights, part))
        total = seen.sum(axis=1, keepdims=True)
        expected = total * chance
        for rows in features(part):
            order = np.argsort(rows, kind="stable")
            heads = np.flatnonzero(np.r_[True, np.diff(rows[order]) != 0])
            used = rows[order[heads]]
            slope[used] += np.add.reduceat((seen - expected)[order], heads)
            curve[used] += np.add.reduceat((expected * (1 - chance))[order], heads)
    yield _gradient_rows(slope, curve)


def train_classes(triples: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Fit the weights to ``triples(context, class, n)`` by diagonal Newton steps.

    The tasks' gradients are summed by feature before they are collected, so
    the driver gets one gradient a round, however many tasks there are.
    """
    spark = triples.sparkSession
    gradient = "feature int, slope binary, curve binary"
    weights = np.zeros((FEATURES, CLASSES))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(weights)
        parts = (triples.mapInArrow(partial(_gradient_batches, shared), gradient)
                 .repartition(GRADIENT_PARTS, "feature").mapInArrow(_sum_batches, gradient).toArrow())
        slope, curve = np.zeros(weights.shape), np.zeros(weights.shape)
        for part in parts.to_batches():
            _add_gradient(slope, curve, part)
        # Four features are on at a time, so each takes a quarter of the step.
        weights = weights + np.clip((slope - 0.1 * weights) / (curve + 1.0), -4, 4) / 4
        shared.unpersist()
    return weights


def pair_numbers(places: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
    """The number of each token's pair with the one before it, or -1 where either
    isn't frequent.  ``start`` stands before a text's first token."""
    before = np.roll(places, 1)
    before[bounds[:-1]] = start
    return np.where((places >= 0) & (before >= 0), before << PAIR_BITS | places, -1)


def _pair_batches(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = shared.value
    for _, data, offsets in text_slices(batches, max_bytes=4 << 20):
        hashes, _, bounds = tokens(data, offsets)
        pairs = pair_numbers(lookup(words, hashes), bounds, len(words))
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["pair", "n"])


def filter_keys(numbers):
    """Pair numbers with both words in their lowest bits, for numpy and Spark alike."""
    if isinstance(numbers, Column):
        return numbers.bitwiseXOR(F.shiftright(numbers, 11))
    return (numbers ^ (numbers >> 11)).astype(np.uint64)


class Pairs(NamedTuple):
    """What a task knows of word pairs: the frequent ones with their counts, a
    filter of the others, and for every first word how often it occurs and the
    share of its followers that goes by the classes (log10)."""
    numbers: np.ndarray
    counts: np.ndarray
    others: np.ndarray
    firsts: np.ndarray
    rest: np.ndarray


def learn_pairs(texts: DataFrame, words: np.ndarray, counts: np.ndarray, total: int) -> tuple[Pairs, DataFrame]:
    """Pairs of the sorted ``words`` in ``texts(text)``, and the table
    ``(word, n)`` of those that tasks don't hold, with spread keys."""
    spark = texts.sparkSession
    pairs = saved(texts.mapInArrow(partial(_pair_batches, spark.sparkContext.broadcast(words)), "pair long, n long")
                  .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1"))
    firsts = np.append(counts, counts[lookup(words, np.array([END]))] if len(words) else 1).astype(np.float64)
    taken = pairs.groupBy(F.shiftright("pair", PAIR_BITS).alias("first")).agg(
        F.sum(F.col("n") - DISCOUNT).alias("taken")).toPandas()
    rest = np.ones(len(firsts))
    rest[taken["first"].to_numpy(np.int64)] -= taken.taken.to_numpy() / firsts[taken["first"].to_numpy(np.int64)]
    frequent = F.col("n") >= F.lit(max(total * PAIR_SHARE, 2))
    head = pairs.where(frequent).toPandas().sort_values("pair")
    others = pairs.where(~frequent).select(F.xxhash64("pair").alias("word"), "n", "pair")
    return Pairs(head.pair.to_numpy(np.int64), head.n.to_numpy(np.float64), bit_filter(others.select(filter_keys(F.col("pair")))),
                 firsts, np.log10(rest)), others.select("word", "n")


class Model(NamedTuple):
    """Everything a task needs but the counts of the rarer words and pairs."""
    classes: Classes
    chances: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    pairs: Pairs


def pair_steps(model: Model, places: np.ndarray, bounds: np.ndarray, own: np.ndarray, steps: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The steps with what pairs add to them; then the tokens whose pair is still
    to be looked up, these pairs, and the number that joins their count."""
    pairs = model.pairs
    numbers = pair_numbers(places, bounds, len(model.words))
    first = np.roll(places, 1)
    first[bounds[:-1]] = len(model.words)
    steps = steps + np.where(first >= 0, pairs.rest[first], 0.0)
    at = lookup(pairs.numbers, numbers)
    held = np.flatnonzero(at >= 0)
    share = (pairs.counts[at[held]] - DISCOUNT) / pairs.firsts[first[held]]
    steps[held] = np.log10(share + 10 ** (own[held] + steps[held])) - own[held]
    open_ = np.flatnonzero((numbers >= 0) & (at < 0) & maybe_in(pairs.others, filter_keys(numbers)))
    floor = pairs.firsts[first[open_]] * 10 ** (own[open_] + steps[open_])
    steps[open_] = -own[open_] - np.log10(pairs.firsts[first[open_]])
    return steps, open_, numbers[open_], floor


COLUMNS = ["row", "doc_id", "word", "rare", "n_tokens", "n_known", "own", "steps", "floor"]


def _score_batches(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with its id and the sums over its frequent words and pairs,
    and one for each of its rarer words (``rare``) and pairs (``floor``), whose counts are still
    to be looked up."""
    model = shared.value
    for rows, data, offsets in text_slices(batches):
        hashes, classes, bounds = tokens(data, offsets)
        classes = model.classes.refine(hashes, classes)
        steps = model.chances[contexts(classes, bounds), classes] - model.sizes[classes]
        found = lookup(model.words, hashes)
        known = found >= 0
        own = np.where(known, model.counts[found], 0.0) if len(model.words) else np.zeros(len(hashes))
        steps, paired, pairs, floor = pair_steps(model, np.where(known, found, -1), bounds, own, steps)
        ids = rows.column("row").to_numpy()
        sums = lambda values: np.add.reduceat(values.astype(np.float64), bounds[:-1])
        text_of = np.repeat(np.arange(len(ids)), np.diff(bounds))[~known]
        order = np.lexsort((hashes[~known], text_of))
        word, text = hashes[~known][order], text_of[order]
        heads = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])]) if len(word) else order
        times = np.diff(np.r_[heads, len(word)])
        docs = rows.column("doc_id")
        zeros = np.zeros(len(heads))
        text_of = np.repeat(np.arange(len(ids)), np.diff(bounds))[paired]
        for first in range(0, len(paired), 100_000):
            part = slice(first, first + 100_000)
            none = pa.array(np.zeros(len(paired[part]), np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[text_of[part]]), pa.nulls(len(none), docs.type), pa.array(pairs[part]), none, none, none,
                 none.cast(pa.float64()), none.cast(pa.float64()), pa.array(floor[part].astype(np.float32))], names=COLUMNS)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate((ids, ids[text[heads]]))),
            pa.concat_arrays([docs, pa.nulls(len(heads), docs.type)]),
            # A text's own row needs no count; its key only spreads the rows.
            pa.array(np.concatenate((mix(ids.astype(np.uint64)), word[heads])).view(np.int64)),
            pa.array(np.concatenate((np.zeros(len(ids), np.int64), times))),
            pa.array(np.concatenate((np.diff(bounds), np.zeros(len(heads), np.int64)))),
            pa.array(np.concatenate((sums(known).astype(np.int64), np.zeros(len(heads), np.int64)))),
            pa.array(np.concatenate((sums(own), zeros))), pa.array(np.concatenate((sums(steps), zeros))),
            pa.nulls(len(ids) + len(heads), pa.float32())], names=COLUMNS)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every
    row of ``docs(doc_id, text)``, learned from the rows where ``training`` holds.

    Tokens are lower-cased words and an end token.  ``base_score`` is the
    text's log10 probability by smoothed word counts alone, ``score`` that of
    the model.  Null texts count as empty and have only the end token.
    """
    spark = docs.sparkSession
    learned = docs.where(training).select("text")
    counts = saved(learned.mapInArrow(_count_batches, "word long, class int, n long")
                   .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    end = int(END)
    common = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    order = np.argsort(common.word.to_numpy(np.int64).view(np.uint64))
    classes = Classes(common.word.to_numpy(np.int64).view(np.uint64)[order], order.astype(np.int64))
    triples = saved(learned.mapInArrow(partial(_triple_batches, spark.sparkContext.broadcast(classes)),
                                       "context long, class int, n long")
                    .groupBy("context", "class").agg(F.sum("n").alias("n"))
                    .repartition(GRADIENT_PARTS, "context"))
    weights = train_classes(triples)
    # Tokens and distinct words of each class, without the words that left it.
    members, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        members[row["class"]], words[row["class"]] = row["n"], row["v"]
    for number, row in enumerate(common.itertuples(index=False)):
        members[row[1]] -= row.n
        words[row[1]] -= 1
        members[number], words[number] = row.n, 1
    head = counts.where(F.col("n") >= F.lit(max(total["n"] * HEAD_SHARE, 1))).select("word", "n").toPandas()
    head_words = head.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(head_words)
    chances = np.concatenate([(class_chances(weights, part) / np.log(10)).astype(np.float32)
                              for part in np.split(np.arange(CLASSES ** 2), CLASSES)])
    head_words, head_counts = head_words[order], head.n.to_numpy(np.float64)[order]
    pairs, rare_pairs = learn_pairs(learned, head_words, head_counts, total["n"])
    model = spark.sparkContext.broadcast(Model(
        classes, chances, np.log10(members + 0.5 * (words + 1)), head_words, np.log10(head_counts + 0.5), pairs))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = texts.mapInArrow(partial(_score_batches, model), "row long, " + column_types(docs, ["doc_id"])
                             + ", word long, rare long, n_tokens long, n_known long, own double, steps double, "
                             "floor float")
    # Pairs share the join with the words; their numbers are hashed to spread.
    found = found.withColumn("word", F.when(F.isnull("floor"), F.col("word")).otherwise(F.xxhash64("word")))
    count = F.coalesce("n", F.lit(0))
    pair = F.log10(F.col("floor") + F.when(count > 0, count - DISCOUNT).otherwise(0.0))
    base = float(np.log10(total["n"] + 0.5 * (total["v"] + 1)))
    return (found.join(counts.select("word", "n").union(rare_pairs), "word", "left").groupBy("row").agg(
        F.first("doc_id", ignorenulls=True).alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(count > 0, F.col("rare")).otherwise(0)).alias("n_known"),
        F.sum(F.col("own") + F.col("rare") * F.log10(count + 0.5)).alias("own"), F.sum(F.col("steps") + F.coalesce(pair, F.lit(0.0))).alias("steps"))
        .select("doc_id", "n_tokens", "n_known", F.lit(total["n"]).cast("long").alias("train_tokens"),
                (F.col("own") - F.col("n_tokens") * base).alias("base_score"),
                (F.col("own") + F.col("steps")).alias("score")))
