"""Toxicity scores from subword embeddings, learned from labelled documents.

A text is read in passages of ``PASSAGE_WORDS`` words.  Every run of three to
five bytes inside a word, its edges included, has an embedding; a passage is
the average of its embeddings under a linear softmax, and a document scores
as its most toxic passage, so that a few words count as much in a long text
as in a short one.  Misspelt or inflected words that training never saw still
share most of their character runs with words it did see.

Training reads a repeatable sample of at most ``TRAINING_DOCUMENTS`` labelled
documents twice.  The first pass counts, for every hashed character run, in
how many toxic and clean documents it occurs.  Those counts start the
embeddings and pick each document's most telling passage; the second pass
brings these passages to the driver, where embeddings and softmax are trained
together in numpy.  Scoring reads every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import saved
from .textarrays import FOLD, column_types, span_hashes, text_slices, word_spans

BUCKET_BITS = 18
GRAM_LENGTHS = (3, 4, 5)
PASSAGE_WORDS = 24
EMBEDDING_SIZE = 8
TRAINING_DOCUMENTS = 20_000
#: Longer words are read as several, so that no passage grows beyond a kilobyte.
LONGEST_WORD = 40
PRIOR_DOCUMENTS = 10
#: A passage with fewer character runs is averaged as if it had so many, the
#: rest neutral; else one odd word could decide a short passage.
LEAST_RUNS = 200


def passages(data: np.ndarray, offsets: np.ndarray, words: int = PASSAGE_WORDS):
    """Folded bytes with a space around every text; each passage's first byte
    (with the end of the last one), and how many passages lie before each text.

    A text has at least one passage, also when it has no words.  Words that
    only repeat the one before them and white space beyond one byte are left out.
    """
    count = len(offsets) - 1
    text_of = np.repeat(np.arange(count), np.diff(offsets))
    folded = np.full(len(data) + count + 1, 0x20, dtype=np.uint8)
    folded[np.arange(len(data)) + text_of + 1] = FOLD[data]
    heads = offsets + np.arange(count + 1)
    whole = np.array([0, len(folded)])
    opens, closes, _ = word_spans(folded, whole)
    cuts = (closes - opens - 1) // LONGEST_WORD
    if cuts.any():
        at = np.arange(1, cuts.sum() + 1) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        folded[np.repeat(opens, cuts) + at * LONGEST_WORD] = 0x20
        opens, closes, _ = word_spans(folded, whole)
    codes = span_hashes(folded, opens, closes)
    again = np.zeros(len(opens), dtype=bool)
    again[1:] = (codes[1:] == codes[:-1]) & (np.searchsorted(heads, opens[1:]) == np.searchsorted(heads, opens[:-1]))
    if again.any():
        sizes = closes[again] - opens[again]
        folded[np.repeat(opens[again] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = 0x20
    kept = folded != 0x20
    kept[1:] |= folded[:-1] != 0x20
    kept[heads] = True
    heads, opens = (np.cumsum(kept) - 1)[heads], (np.cumsum(kept) - 1)[opens[~again]]
    folded = folded[kept]
    first = np.searchsorted(opens, heads[:-1])
    rank = np.arange(len(opens)) - np.repeat(first, np.diff(np.append(first, len(opens))))
    later = opens[(rank % words == 0) & (rank > 0)] - 1
    starts = np.sort(np.concatenate((heads[:-1], later)))
    return folded, np.append(starts, heads[-1]), np.searchsorted(starts, heads)


def grams(folded: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length: the starts of the runs within a word, and their buckets."""
    spaces = np.concatenate(([0], np.cumsum(folded == 0x20)))
    wide = folded.astype(np.uint64)
    code = wide[:-1] | wide[1:] << np.uint64(8)
    for length in range(3, max(GRAM_LENGTHS) + 1):
        if len(wide) < length:
            return
        code = code[:len(wide) - length + 1] | wide[length - 1:] << np.uint64(8 * (length - 1))
        if length in GRAM_LENGTHS:
            inner = spaces[length - 1:-1] - spaces[1:len(spaces) - length + 1]
            starts = np.flatnonzero(inner == 0)
            salted = code[starts] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(length)
            salted ^= salted >> np.uint64(29)
            yield starts, (salted * np.uint64(0xBF58476D1CE4E5B9)
                           >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def passage_margins(folded: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Average weight of the character runs of each passage."""
    total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
    for starts, buckets in grams(folded):
        sums = np.concatenate(([0.0], np.cumsum(weights[buckets], dtype=np.float64)))
        cuts = np.searchsorted(starts, bounds)
        total += sums[cuts[1:]] - sums[cuts[:-1]]
        count += np.diff(cuts)
    return total / np.maximum(count, LEAST_RUNS)


def _gram_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of this task each bucket occurs."""
    seen = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    texts = np.zeros(2, dtype=np.int64)
    for rows, data, offsets in text_slices(batches):
        labels = rows.column("label").to_numpy().astype(np.int64)
        folded, starts, first = passages(data, offsets)
        cuts = starts[first]
        keys = [buckets + ((np.searchsorted(cuts, at, side="right") - 1) << BUCKET_BITS)
                for at, buckets in grams(folded)]
        keys = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
        for label in (0, 1):
            mine = keys[labels[keys >> BUCKET_BITS] == label]
            seen[label] += np.bincount(mine & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS)
            texts[label] += int((labels == label).sum())
    used = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(used, -1)), pa.array(np.append(seen[0][used], texts[0])),
         pa.array(np.append(seen[1][used], texts[1]))], names=["bucket", "clean", "toxic"])


def _telling_passages(weights, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passage of each document that the given weights find most toxic."""
    for rows, data, offsets in text_slices(batches):
        folded, starts, first = passages(data, offsets)
        margins = passage_margins(folded, starts, weights.value)
        best = [a + int(np.argmax(margins[a:b])) for a, b in zip(first[:-1], first[1:])]
        texts = [folded[starts[p]:starts[p + 1] + 1].tobytes() for p in best]
        yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(texts, pa.binary())],
                                         names=["label", "passage"])


def train_softmax(passage_texts: list[bytes], labels: np.ndarray, start: np.ndarray,
                  epochs: int = 6, rate: float = 0.5, batch: int = 128, seed: int = 7
                  ) -> np.ndarray:
    """Train embeddings and softmax together; returns the weight that each
    bucket's embedding has in the toxic margin.

    ``start`` (one log-odds per bucket) sets the first embedding dimension.
    """
    rng = np.random.default_rng(seed)
    found = [np.concatenate([b for _, b in grams(np.frombuffer(text, np.uint8))] or [np.zeros(0, np.int64)])
             for text in passage_texts]
    embeddings = rng.normal(0, 0.05, (1 << BUCKET_BITS, EMBEDDING_SIZE))
    embeddings[:, 0] = start
    softmax = np.zeros((EMBEDDING_SIZE, 2))
    softmax[0] = -1.0, 1.0
    bias = np.zeros(2)
    share = np.array([0.5 / max(1, (labels == k).sum()) for k in (0, 1)]) * len(labels)
    squares = np.full(1 << BUCKET_BITS, 1e-6)
    for epoch in range(epochs):
        order = rng.permutation(len(found))
        for at in range(0, len(order), batch):
            chosen = [i for i in order[at:at + batch] if len(found[i])]
            if not chosen:
                continue
            sizes = np.array([len(found[i]) for i in chosen])
            flat = np.concatenate([found[i] for i in chosen])
            heads = np.cumsum(sizes) - sizes
            shares = 1 / np.maximum(sizes, LEAST_RUNS)[:, None]
            mean = np.add.reduceat(embeddings[flat], heads, axis=0) * shares
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            slope = odds / odds.sum(axis=1, keepdims=True)
            slope[np.arange(len(chosen)), labels[chosen]] -= 1
            slope *= share[labels[chosen]][:, None] / len(chosen)
            back = np.repeat((slope @ softmax.T) * shares, sizes, axis=0)
            softmax -= rate * mean.T @ slope
            bias -= rate * slope.sum(axis=0)
            used, where = np.unique(flat, return_inverse=True)
            step = np.stack([np.bincount(where, back[:, d]) for d in range(EMBEDDING_SIZE)], axis=1)
            squares[used] += (step ** 2).mean(axis=1)
            embeddings[used] -= rate * 0.2 * step / np.sqrt(squares[used])[:, None]
    toward = softmax[:, 1] - softmax[:, 0]
    return (embeddings @ toward).astype(np.float32)


def fit_scale(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities of label 1
    (logistic regression by Newton's method, lightly regularised)."""
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    solution = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ solution, -30, 30)))
        slope = inputs.T @ (chance - labels) + 1e-2 * solution
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        solution -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(solution[0]), float(solution[1])


class ToxicityModel(NamedTuple):
    """One weight per bucket of character runs, and the scale of the scores."""
    weights: np.ndarray
    slope: float
    offset: float


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    Labels other than 0 and 1 and rows with a null id are ignored.  Without
    rows of both kinds the model gives every text the share of label 1 (0.5
    where nothing is labelled).
    """
    chosen = (labels.where("label in (0, 1) and doc_id is not null")
              .select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    counts = (sample.select("text", "label")
              .mapInArrow(_gram_documents, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .toPandas())
    clean, toxic = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)
    clean[counts.bucket], toxic[counts.bucket] = counts.clean, counts.toxic
    if not (clean[-1] and toxic[-1]):
        share = min(max((toxic[-1] + 0.5) / (toxic[-1] + clean[-1] + 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, float(np.log(share / (1 - share))))
    # Log-odds of each run against the overall share, which PRIOR_DOCUMENTS
    # documents more per run pull the rare ones towards.
    share = toxic[-1] / (toxic[-1] + clean[-1])
    start = (np.log((toxic[:-1] + PRIOR_DOCUMENTS * share) / (clean[:-1] + PRIOR_DOCUMENTS * (1 - share)))
             - np.log(share / (1 - share)))
    start = docs.sparkSession.sparkContext.broadcast(start.astype(np.float32))
    telling = (sample.select("text", "label")
               .mapInArrow(partial(_telling_passages, start), "label int, passage binary")
               .toPandas().sort_values(["passage", "label"]))
    found = [bytes(passage) for passage in telling.passage]
    marks = telling.label.to_numpy().astype(np.int64)
    weights = train_softmax(found, marks, start.value)
    margins = np.array([passage_margins(np.frombuffer(text, np.uint8), np.array([0, len(text)]),
                                        weights)[0] for text in found])
    return ToxicityModel(weights, *fit_scale(margins, marks))


def text_scores(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """The score of each text's most toxic passage."""
    folded, starts, first = passages(data, offsets)
    margins = np.maximum.reduceat(passage_margins(folded, starts, model.weights), first[:-1])
    return 1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30)))


def _score_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(text_scores(data, offsets, model.value))],
            names=["doc_id", "score"])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``.

    Null and empty texts score as a text without words.  Other columns are
    ignored, repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score_batches, shared), column_types(docs, ["doc_id"]) + ", score double")


def _keep_batches(model, threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        yield rows.filter(pa.array(text_scores(data, offsets, model.value) < threshold))


def keep_below(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score below a threshold, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_keep_batches, shared, threshold), docs.schema)
