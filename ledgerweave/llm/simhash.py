"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set, so documents that share most shingles differ in few bits.

Fingerprints are compared in buckets.  The 64 bits are cut into
``max_distance + 2`` bands; two fingerprints within the distance agree in two
bands at least, so each pair meets in the bucket of some pair of bands.
Within a bucket the comparison is bit-sliced: bit ``p`` of 64 neighbouring
fingerprints forms one machine word, a query is compared with all 64 by one
exclusive or, and carry-save counters hold the 64 running distances as words
too.  A word is abandoned once all its distances exceed the radius.

A bucket returns a spanning forest of its links, never all pairs.  Buckets
with more than ``BUCKET_ROWS`` fingerprints are not compared as they are:
their members are dealt again by four of ``max_distance + 4`` bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import components, join_evenly, saved
from .textarrays import LOWER, WHITE, column_types, text_slices, word_spans

HASH_SEED = 42
BUCKET_ROWS = 4096
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_ONE = np.uint64(1)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, and the bounds of each text's hashes.

    A shingle is ``words`` consecutive words joined by single spaces; a text
    with fewer words has one shingle of all of them, one without words none.
    """
    starts, ends, bounds = word_spans(data, offsets)
    lengths = ends - starts
    closes = np.cumsum(lengths + 1) - 1
    opens = closes - lengths
    joined = np.full(int(closes[-1]) + 1 if len(closes) else 0, 0x20, dtype=np.uint8)
    inside = np.flatnonzero(~WHITE[data])
    joined[inside + np.repeat(opens - starts, lengths)] = LOWER[data[inside]]
    joined = joined.tobytes()
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    here = np.arange(len(starts))
    final = np.minimum(here + words - 1, bounds[text_of + 1] - 1)
    used = np.flatnonzero((here == bounds[text_of]) | (here + words <= bounds[text_of + 1]))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(opens[used].tolist(), closes[final[used]].tolist())),
                         dtype=np.uint64, count=len(used))
    return hashes, np.searchsorted(used, bounds)


def majority_bits(hashes: np.ndarray, bounds: np.ndarray, step: int = 1 << 17) -> np.ndarray:
    """One fingerprint per segment: the bits set in over half of its hashes."""
    sizes = np.diff(bounds)
    counts = np.zeros((len(sizes), 64), dtype=np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for first in range(0, len(hashes), step):
        part = hashes[first:first + step]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        here = owner[first:first + step]
        heads = np.flatnonzero(np.r_[True, here[1:] != here[:-1]])
        counts[here[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
    set_bits = (2 * counts > sizes[:, None]).astype(np.uint8)
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()


def _fingerprint_batches(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        prints = majority_bits(*shingle_hashes(data, offsets, words))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints.view(np.int64))],
                                         names=["doc_id", "bits"])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``(doc_id, bits)`` for ``docs(doc_id, text)``; texts without words get zero."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_fingerprint_batches, words), column_types(docs, ["doc_id"]) + ", bits long")


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int, step: int = 1 << 15
                ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(i, j)``, ``i < j < ends[i]``, of fingerprints within the radius."""
    count = len(prints)
    lanes = -(-count // 64)
    bits = np.zeros((lanes * 64, 64), dtype=np.uint8)
    bits[:count] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                                 bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    here = np.arange(count)
    first, last = (here + 1) // 64, (ends - 1) // 64
    blocks = np.where(ends > here + 1, last - first + 1, 0)
    before = np.concatenate(([0], np.cumsum(blocks)))
    row = 0
    while row < count:
        # Whole rows up to about ``step`` (query, word) comparisons at a time.
        until = max(row + 1, int(np.searchsorted(before, before[row] + step, side="right")) - 1)
        query = np.repeat(here[row:until], blocks[row:until])
        word = (np.arange(len(query)) - np.repeat(before[row:until] - before[row], blocks[row:until])
                + first[query])
        low = np.clip(query + 1 - 64 * word, 0, 63).astype(np.uint64)
        high = np.clip(64 * (word + 1) - ends[query], 0, 63).astype(np.uint64)
        over = ~((_ALL << low) & (_ALL >> high))
        counters = [np.zeros(len(query), dtype=np.uint64) for _ in range((radius + 1).bit_length())]
        for plane in range(64):
            carry = planes[plane][word] ^ (np.uint64(0) - ((prints[query] >> np.uint64(plane)) & _ONE))
            beyond = None
            for place, counter in enumerate(counters):
                carry, counters[place] = counter & carry, counter ^ carry
                digit = counters[place] if (radius + 1) >> place & 1 else ~counters[place]
                beyond = digit if beyond is None else beyond & digit
            over |= beyond
            if plane % 8 == 7:
                alive = over != _ALL
                if not alive.all():
                    query, word, over = query[alive], word[alive], over[alive]
                    counters = [counter[alive] for counter in counters]
        if len(query):
            found, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1,
                                                   bitorder="little"))
            yield query[found], word[found] * 64 + lane
        row = until


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of each linked pair; every entry then names its smallest member."""
    while True:
        a, b = roots[left], roots[right]
        if np.array_equal(a, b):
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def _link_batches(radius: int, limit: int | None, batches: Iterator[pa.RecordBatch]
                  ) -> Iterator[pa.RecordBatch]:
    """Links of each bucket; ``b`` is null for members of a bucket over the limit."""
    def out(a, b=None):
        b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b], names=["a", "b"])

    def compared(keys, prints):
        heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[heads, len(keys)])
        prints = prints[np.repeat(sizes, sizes) > 1]
        sizes = sizes[sizes > 1]
        if not len(prints):
            return
        roots = np.arange(len(prints))
        for left, right in close_pairs(prints, np.repeat(np.cumsum(sizes), sizes), radius):
            roots = merge_roots(roots, left, right)
        linked = np.flatnonzero(roots != np.arange(len(prints)))
        if len(linked):
            yield out(prints[linked], prints[roots[linked]])

    keys, prints, crowded = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
    for batch in batches:
        new = batch.column("key").to_numpy()
        bits = batch.column("bits").to_numpy().view(np.uint64)
        if crowded is not None:
            rest = int(np.argmax(new != crowded)) if (new != crowded).any() else len(new)
            if rest:
                yield out(bits[:rest])
                new, bits = new[rest:], bits[rest:]
            if not len(new):
                continue
            crowded = None
        keys, prints = np.concatenate((keys, new)), np.concatenate((prints, bits))
        tail = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        yield from compared(keys[:tail], prints[:tail])
        keys, prints = keys[tail:], prints[tail:]
        if limit and len(keys) > limit:
            yield out(prints)
            crowded, keys, prints = keys[0], keys[:0], prints[:0]
    yield from compared(keys, prints)


def _bucketed(prints: DataFrame, max_distance: int, shared: int) -> DataFrame:
    """Each fingerprint once for every choice of ``shared`` of the bands."""
    bands = np.array_split(np.arange(64), max_distance + shared)
    masks = [sum(1 << int(bit) for band in chosen for bit in band)
             for chosen in combinations(bands, shared)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*[F.xxhash64(F.lit(number), F.col("bits").bitwiseAND(F.lit(mask)))
                     for number, mask in enumerate(masks)])
    return (prints.select("bits", F.explode(keys).alias("key"))
            .repartition("key").sortWithinPartitions("key", "bits"))


def near_links(prints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``prints(bits)`` within the distance."""
    found = saved(_bucketed(prints, max_distance, 2).mapInArrow(
        partial(_link_batches, max_distance, bucket_rows), "a long, b long"))
    links = found.where("b is not null")
    crowded = found.where("b is null").select(F.col("a").alias("bits")).distinct()
    if crowded.isEmpty():
        return links
    return links.union(_bucketed(crowded, max_distance, 4).mapInArrow(
        partial(_link_batches, max_distance, None), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` reachable over links of at most ``max_distance`` differing
    bits.  Null and empty texts have fingerprint zero and link like any
    other; repeated rows stay, in one component; other columns are ignored.
    """
    prints = saved(fingerprints(docs, words))
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    roots = components(near_links(distinct.select("bits"), max_distance))
    member = saved(distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.col("n").alias("copies"), F.coalesce("root", "bits").alias("root")))
    size = member.agg(F.count("*").alias("prints"), F.sum("copies").alias("rows")).first()
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n"))
    groups = join_evenly(member, smallest, "root", size.prints).select(
        "bits", "component_id", F.col("copies").alias("n"))
    return (join_evenly(prints, groups, "bits", size.rows or 0)
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))
