"""Removal of word passages that occur earlier in the corpus.

A word goes if some window of ``length`` words over it also starts earlier.
Every window has a Rabin-Karp hash: a polynomial over its words' own hashes,
so equal word sequences meet wherever they lie.

1. Equal windows share their smallest short run of words, so a window whose
   smallest run occurs once can't repeat.  Spark counts these runs, about one
   for every seven windows, and the repeated ones make up a bit filter.
2. The windows that pass are grouped by hash.  Repeats within a slice of texts
   are settled before that, so a passage that a third of all documents share
   sends one window per slice, not one per document.
3. All but the first window of each hash are removed; those of a document are
   merged into maximal intervals.

Hashes have 64 bits: among n windows that pass the filter, about n*n / 2**65
pairs of different ones are taken for equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import saved
from .textarrays import column_types, mix, span_hashes, text_slices, word_spans

SLICE_BYTES = 2 << 20
#: The filter takes 16 bits for each repeated run up to this size (128 MB).
#: Beyond that it lets more unrepeated windows through; results don't change.
MOST_FILTER_BITS = 1 << 30
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEAST_LONG = -(1 << 63)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` neighbouring words, one per first word."""
    count = max(len(words) - length + 1, 0)
    codes = np.zeros(count, dtype=np.uint64)
    for place in range(length):
        codes = codes * _MULTIPLIER + words[place:place + count]
    return mix(codes)


def _of_neighbours(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    count = max(len(values) - width + 1, 0)
    return reduce(pick, (values[place:place + count] for place in range(width)))


def _run_length(length: int) -> int:
    return max(1, 2 * length // 5)


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = word_spans(data, offsets)
    return span_hashes(data, starts, ends), bounds


def _run_batches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of words is the smallest of a window."""
    width = length - _run_length(length) + 1
    for _, data, offsets in text_slices(batches, max_bytes=SLICE_BYTES):
        runs = window_hashes(_hashed_words(data, offsets)[0], _run_length(length))
        if len(runs) < width:
            continue
        edge = np.zeros(width - 1, dtype=np.uint64)
        least = np.concatenate((edge, _of_neighbours(np.minimum, runs, width), edge))
        found, counts = np.unique(runs[runs == _of_neighbours(np.maximum, least, width)], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["run", "n"])


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A bit filter of the one column of ``keys``: the lowest bits of a key name its bit."""
    bits = min(max(1 << (16 * keys.count()).bit_length(), 1 << 16), MOST_FILTER_BITS)
    slots = keys.toDF("key").select(F.col("key").bitwiseAND(F.lit(bits - 1)).alias("slot"))
    found = np.zeros(bits // 8, dtype=np.uint8)
    # Spark's bitmaps hold 32,768 bits each.
    for row in slots.groupBy(F.expr("slot div 32768").alias("part")).agg(
            F.expr("bitmap_construct_agg(slot % 32768)").alias("bits")).toLocalIterator():
        found[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return found


def maybe_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter has each key's bit: always so for the keys it was made of."""
    slot = (keys & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7) & 1).astype(bool)


def _repeated_runs(texts: DataFrame, length: int) -> np.ndarray:
    """A filter of the runs that are the smallest of two windows or more."""
    return bit_filter(saved(texts.select("text").mapInArrow(partial(_run_batches, length), "run long, n long")
                            .groupBy("run").agg(F.sum("n").alias("n")).where("n > 1").select("run")))


def _window_batches(length: int, repeated, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first window of each hash in a slice, and the intervals of the others."""
    def out(hashes, text, starts, sizes, settled):
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(owners[text]), pa.array(twins[text]),
             pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(np.full(len(text), settled))],
            names=["hash", "owner", "twin", "start", "size", "settled"])

    for rows, data, offsets in text_slices(batches, max_bytes=SLICE_BYTES):
        words, bounds = _hashed_words(data, offsets)
        runs = window_hashes(words, _run_length(length))
        width = length - _run_length(length) + 1
        if len(runs) < width:
            continue
        least = _of_neighbours(np.minimum, runs, width)
        text = np.repeat(np.arange(rows.num_rows), np.diff(bounds))[:len(least)]
        near = np.flatnonzero(maybe_in(repeated.value, least)
                              & (np.arange(length, length + len(least)) <= bounds[text + 1]))
        if not len(near):
            continue
        owners, twins = (rows.column(name).to_numpy() for name in ("owner", "twin"))
        hashes, text = window_hashes(words, length)[near], text[near]
        place = near - bounds[text]
        order = np.lexsort((place, twins[text], owners[text], hashes))
        fresh = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]
        first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
        later = np.zeros(len(order), dtype=bool)
        later[order] = ((place[order] != place[first]) | (owners[text[order]] != owners[text[first]])
                        | (twins[text[order]] != twins[text[first]]))
        yield out(hashes[~later], text[~later], place[~later], np.full(np.count_nonzero(~later), length), False)
        text, place = text[later], place[later]
        if len(text):
            apart = (text[1:] != text[:-1]) | (place[1:] - place[:-1] > length)
            heads, tails = np.flatnonzero(np.r_[True, apart]), np.flatnonzero(np.r_[apart, True])
            yield out(hashes[later][heads] + heads.astype(np.uint64), text[heads], place[heads],
                      place[tails] + length - place[heads], True)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, starts, sizes in zip(batch.column("text").cast(pa.binary()), *map(batch.column, ("starts", "sizes"))):
            words, merged, left, at = (text.as_py() or b"").split(), [], [], 0
            if starts.is_valid:
                starts, sizes = starts.values.to_numpy(), sizes.values.to_numpy()
                order = np.argsort(starts)
                starts, stops = starts[order], np.maximum.accumulate((starts + sizes)[order])
                apart = starts[1:] > stops[:-1]
                merged = list(zip(starts[np.r_[True, apart]].tolist(), stops[np.r_[apart, True]].tolist()))
            for start, stop in merged:
                left += words[at:start]
                at = stop
            counts.append(len(words))
            removed.append([{"start": start, "stop": stop} for start, stop in merged])
            kept.append(b" ".join(left + words[at:]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "removed", "kept"])


def without_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``(doc_id, n_words, removed, kept)`` for every row of ``docs(doc_id, text)``.

    ``removed`` lists the maximal intervals of removed words (from 0, ends
    exclusive), ``kept`` holds the other words joined by single spaces.  What
    starts earlier has the smaller ``doc_id`` or, within a document, the
    earlier place.  Null and empty texts have no words.  Rows without an id
    come first; rows with one id and different texts are different documents,
    in the order of a hash of their texts; equal rows are one document, which
    both keep or lose alike.  Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST_LONG)).alias("owner"),
                        F.hash("text").alias("twin"))
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_runs(texts, length))
    windows = texts.select("text", "owner", "twin").mapInArrow(
        partial(_window_batches, length, repeated),
        "hash long, owner long, twin int, start int, size int, settled boolean")
    order = Window.partitionBy("hash", "settled").orderBy("owner", "twin", "start")
    removed = (windows.withColumn("place", F.rank().over(order)).where("settled or place > 1")
               .groupBy("owner", "twin").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes")))
    return texts.join(removed, ["owner", "twin"], "left").select("doc_id", "text", "starts", "sizes").mapInArrow(
        _cut_batches, column_types(docs, ["doc_id"])
        + ", n_words long, removed array<struct<start: long, stop: long>>, kept string")
