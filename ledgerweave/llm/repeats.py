"""Removal of long strings that occur earlier in the corpus, byte by byte.

A byte goes if some string of ``WINDOW`` bytes over it also starts earlier.
Equal windows must meet in one task without sending every window anywhere, so
windows travel in runs: each window has the smallest hash of the short strings
in it, neighbouring windows mostly share it, and a run of windows with the same
hash is sent as one string.  Equal windows have equal hashes wherever they lie.

1. Count how many different runs each hash has.  Hashes with one can't hold a
   repeated window; the others are noted in a filter of fixed size.  Hashes that
   would fill more than a task are hot: their runs are cut further by a second
   hash of the windows, which deals them to many tasks.
2. Send the runs whose hash may repeat to the task of their hash.  Of runs that
   are equal within a batch only the first goes; the rest is settled there.
3. In each task, order the windows and keep the first of each.  A group that
   outgrows ``GROUP_BYTES`` is ordered piece by piece, and only the first
   windows of the pieces meet again, by their own hash.
4. Cut the covered bytes out of the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import saved
from .textarrays import column_types, gram_hashes, mix, span_hashes, text_slices

WINDOW = 100
GRAM = 32
RUN_WINDOWS = 4096
FILTER_BITS = 1 << 28
GROUP_BYTES = 1_000_000
NO_KEYS = np.zeros(0, dtype=np.uint64)


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, offsets: np.ndarray, hot: np.ndarray = NO_KEYS
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, key to deal by, first byte and end of every run of windows, and the
    hashes that occur twice within a run, whose windows may repeat each other.
    The key is the hash, unless that is ``hot``: then a second one joins in."""
    if len(data) < WINDOW:
        return (NO_KEYS, NO_KEYS, *(np.zeros(0, np.int64),) * 2, NO_KEYS)
    width = WINDOW - GRAM + 1
    grams = gram_hashes(data, GRAM)
    least = _slide(grams, width, np.minimum)
    keys = least
    if len(hot):
        crowded = hot[np.minimum(np.searchsorted(hot, least), len(hot) - 1)] == least
        if crowded.any():
            keys = np.where(crowded, mix(least + _slide(mix(grams), width, np.minimum)), least)
    long = np.flatnonzero(np.diff(offsets) >= WINDOW)
    edges = np.zeros(len(least) + 1, dtype=np.int8)
    edges[offsets[long]] += 1
    edges[offsets[long + 1] - WINDOW + 1] -= 1
    # Texts of just WINDOW bytes in a row end one window where the next begins.
    inside = np.cumsum(edges[:-1]) > 0
    heads = np.ones(len(least), dtype=bool)
    heads[1:] = keys[1:] != keys[:-1]
    heads[offsets[long]] = True
    heads[::RUN_WINDOWS] = True
    starts = np.flatnonzero(heads & inside)
    last = inside.copy()
    last[:-1] &= heads[1:] | ~inside[1:]
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    lowest = np.flatnonzero(grams == _slide(padded, width, np.maximum))
    twice = grams[lowest[1:]][grams[lowest[1:]] == grams[lowest[:-1]]]
    return least[starts], keys[starts], starts, np.flatnonzero(last) + WINDOW, np.unique(twice)


def _batch_runs(batch: pa.RecordBatch, hot: np.ndarray = NO_KEYS):
    """The runs of a batch: hash, key, text row, id, first byte and end within the
    text, whether an equal one came before, the doubled hashes, and the texts."""
    columns, doubled, texts, row = [], [], [], 0
    for rows, data, offsets in text_slices(iter([batch])):
        least, keys, starts, ends, twice = window_runs(data, offsets, hot)
        text = np.searchsorted(offsets, starts, side="right") - 1
        columns.append((least, keys, span_hashes(data, starts, ends), row + text,
                        starts - offsets[text], ends - offsets[text]))
        doubled.append(twice)
        texts += [data[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        row += rows.num_rows
    least, keys, contents, text, starts, ends = (np.concatenate(column) for column in zip(*columns))
    ids = batch.column("doc_id").to_numpy()[text]
    order = np.lexsort((starts, ids, contents, keys))
    same = np.zeros(len(order), dtype=bool)
    same[1:] = ((keys[order[1:]] == keys[order[:-1]]) & (contents[order[1:]] == contents[order[:-1]]))
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    again = np.zeros(len(order), dtype=bool)
    again[order] = (ids[order] != ids[order[first]]) | (starts[order] != starts[order[first]])
    return least, keys, text, ids, starts, ends, again, np.concatenate(doubled), texts


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys, *_, again, doubled, _ = _batch_runs(batch)
            found, counts = np.unique(np.concatenate((keys[~again], doubled)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int32))],
                                             names=["key", "n"])


def _run_batches(repeated, hot, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs to compare, with their bytes, and settled ones without."""
    for batch in batches:
        if not batch.num_rows:
            continue
        least, keys, text, ids, starts, ends, again, _, texts = _batch_runs(batch, hot.value)
        slot = (least % np.uint64(FILTER_BITS)).astype(np.int64)
        used = np.flatnonzero(again | (repeated.value[slot >> 3] >> (slot & 7) & 1).astype(bool))
        for at in range(0, len(used), 50_000):
            part = used[at:at + 50_000]
            runs = [None if done else texts[row][a:b].tobytes() for done, row, a, b in zip(
                again[part].tolist(), text[part].tolist(), starts[part].tolist(), ends[part].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[part].view(np.int64)), pa.array(ids[part]), pa.array(starts[part]),
                 pa.array(ends[part]), pa.array(runs, pa.binary())], names=["key", "doc_id", "start", "stop", "run"])


def repeated_windows(runs: list[bytes], ids: np.ndarray, starts: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the runs: its run, its first byte in the text, its
    hash, and whether an equal one starts earlier (smaller id, then position)."""
    sizes = np.array([len(run) for run in runs])
    heads = np.cumsum(sizes) - sizes
    counts = sizes - WINDOW + 1
    run_of = np.repeat(np.arange(len(runs)), counts)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = gram_hashes(np.frombuffer(b"".join(runs), np.uint8), WINDOW)[heads[run_of] + inner]
    place = starts[run_of] + inner
    owner = ids[run_of]
    order = np.lexsort((place, owner, hashes))
    fresh = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]]
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    again = np.zeros(len(order), dtype=bool)
    again[order] = (owner[order] != owner[first]) | (place[order] != place[first])
    return run_of, place, hashes, again


def _settle_batches(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered bytes of each group; ``window`` names first windows of pieces of
    a group over the limit, which other pieces may still precede."""
    def out(ids, starts, stops, windows=None):
        windows = pa.nulls(len(ids), pa.int64()) if windows is None else pa.array(windows.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(starts), pa.array(stops), windows],
                                          names=["doc_id", "start", "stop", "window"])

    def settled(rows, whole):
        if not rows:
            return
        runs, ids, starts = zip(*rows)
        ids, starts = np.array(ids), np.array(starts)
        run_of, place, hashes, again = repeated_windows(runs, ids, starts)
        joined = np.zeros(len(again) + 1, dtype=bool)
        joined[1:-1] = again[1:] & again[:-1] & (run_of[1:] == run_of[:-1])
        heads, tails = np.flatnonzero(again & ~joined[:-1]), np.flatnonzero(again & ~joined[1:])
        yield out(ids[run_of[heads]], place[heads], place[tails] + WINDOW)
        if not whole:
            yield out(ids[run_of[~again]], place[~again], place[~again] + WINDOW, hashes[~again])

    # Rows held: whole groups, then from ``begun`` on the current one.
    rows, size, current, begun, own, split = [], 0, None, 0, 0, False
    for batch in batches:
        done = batch.filter(batch.column("run").is_null())
        if done.num_rows:
            yield out(*(done.column(name).to_numpy() for name in ("doc_id", "start", "stop")))
        batch = batch.filter(batch.column("run").is_valid())
        for key, *row in zip(*(batch.column(name).to_pylist() for name in ("key", "run", "doc_id", "start"))):
            if key != current:
                if split or size > limit:
                    yield from settled(rows, not split)
                    rows, size = [], 0
                current, begun, own, split = key, len(rows), 0, False
            elif own > limit:
                yield from settled(rows[:begun], True)
                yield from settled(rows[begun:], False)
                rows, size, begun, own, split = [], 0, 0, 0, True
            rows.append(row)
            size += len(row[0])
            own += len(row[0])
    yield from settled(rows, not split)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        found = []
        for first, end, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), rows.column("spans").to_pylist()):
            text, kept, removed, count, at = data[first:end], hashlib.sha256(), 0, 0, 0
            last = -1
            for start, stop in sorted((span["start"], min(span["stop"], end - first)) for span in spans or ()):
                if start > last:
                    count += 1
                    kept.update(text[at:start].tobytes())
                    removed += stop - start
                    at = last = stop
                elif stop > last:
                    removed += stop - last
                    at = last = stop
            kept.update(text[at:].tobytes())
            found.append((end - first, removed, count, kept.hexdigest()))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(column) for column in zip(*found))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(doc_id, start, stop)``: bytes of ``docs(doc_id, text)`` that strings
    with an earlier start cover.  Spans of a document may overlap."""
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = saved(texts.mapInArrow(_key_batches, "key long, n int").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))
    slots = keys.select(F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot"))
    # Fewer keys than shuffle partitions hold more than an even share of the runs.
    share = (keys.agg(F.sum("n")).first()[0] or 0) / int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = np.sort(np.array([row.key for row in keys.where(F.col("n") > share / 2).collect()], np.int64).view(np.uint64))
    # Spark's bitmaps hold 32,768 bits each, so there are 8,192 at most.
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in slots.groupBy(F.expr("slot div 32768").alias("part")).agg(
            F.expr("bitmap_construct_agg(slot % 32768)").alias("bits")).toLocalIterator():
        bitmap[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    runs = texts.mapInArrow(partial(_run_batches, spark.sparkContext.broadcast(bitmap), spark.sparkContext.broadcast(hot)),
                            "key long, doc_id long, start long, stop long, run binary")
    found = saved(runs.repartition("key").sortWithinPartitions("key").mapInArrow(
        partial(_settle_batches, group_bytes), "doc_id long, start long, stop long, window long"))
    settled, pieces = found.where("window is null"), found.where("window is not null")
    first = pieces.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = pieces.join(first, "window").where(F.struct("doc_id", "start") != F.col("first"))
    return settled.select("doc_id", "start", "stop").union(later.select("doc_id", "start", "stop"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for every row of
    ``docs(doc_id, text)``.

    Null texts count as empty.  Ids tell documents apart: rows that repeat an
    id with its text are one document, and rows without an id are kept whole.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_batches, column_types(docs, ["doc_id"])
        + ", n_bytes long, n_removed long, n_spans long, kept_sha256 string")
