"""Benchmark items that leaked into training documents.

The items form an inverted index with BM25 impacts; every passage of every
document is a query.  An item must score at least what remains of its own
score when a fifth of its shingles is missing in the worst places, so the
search can't lose an item that the check behind it would accept.

Most passages are settled by upper bounds.  Words that occur in few items are
essential: without enough of them no item can reach its threshold, whatever
common words the passage has.  For the rest, each block of items has the
greatest impact of every word in it, and only blocks whose sum reaches their
lowest threshold are scored.  Found items are then compared by shingles of
five words, the question (all sentences but the last) and the answer apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textarrays import FOLD, column_types, span_hashes, text_slices, word_spans

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
#: Question and answer each, so that a passage with only one isn't a leak.
LEAST_PART = 0.5
SHARD_BYTES = 4_000_000
BLOCK_ITEMS = 32
K1, B = 1.2, 0.75
_SENTENCE = re.compile(r"(?<=[.!?])\s+")


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of letters and digits, and how many lie before each text."""
    folded = FOLD[data]
    starts, ends, bounds = word_spans(folded, offsets)
    return span_hashes(folded, starts, ends), bounds


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct shingles, each as one number; fewer words make one shingle."""
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    codes = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for place in range(size):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + words[place:len(words) - size + 1 + place]
    return np.unique(codes)


def shingle_share(part: np.ndarray, words: np.ndarray) -> float:
    """Share of the part's shingles that the words hold."""
    size = min(SHINGLE_WORDS, len(part))
    if len(words) < size or not size:
        return 0.0
    mine = shingles(part)
    codes = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for place in range(size):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + words[place:len(words) - size + 1 + place]
    return float(np.isin(mine, codes).mean())


class ItemIndex:
    """A BM25 index of items whose blocks know their greatest impacts."""

    def __init__(self, ids: list[int], texts: list[str]):
        hashed = []
        for item, text in zip(ids, texts):
            sentences = _SENTENCE.split(text.strip())
            parts = [" ".join(sentences[:-1]), sentences[-1]] if len(sentences) > 1 else [text]
            words = [word_hashes(np.frombuffer(p.encode(), np.uint8), np.array([0, len(p.encode())]))[0]
                     for p in (text, *parts)]
            if len(words[0]):
                hashed.append((item, words[0], [part for part in words[1:] if len(part)]))
        # Items of like length share blocks, whose thresholds are alike then.
        self.items = sorted(hashed, key=lambda item: (len(item[1]), item[0]))
        lengths = np.array([len(words) for _, words, _ in self.items], dtype=np.float64)
        self.longest = int(lengths.max()) if len(lengths) else 0
        every = [np.unique(words, return_counts=True) for _, words, _ in self.items]
        owner = np.repeat(np.arange(len(every)), [len(words) for words, _ in every])
        word = np.concatenate([words for words, _ in every] or [np.zeros(0, np.uint64)])
        times = np.concatenate([counts for _, counts in every] or [np.zeros(0)])
        self.words, term = np.unique(word, return_inverse=True)
        spread = np.bincount(term, minlength=len(self.words))
        rarity = np.log(1 + (len(every) - spread + 0.5) / (spread + 0.5))
        impact = rarity[term] * times * (K1 + 1) / (
            times + K1 * (1 - B + B * lengths[owner] / max(lengths.mean(), 1) if len(lengths) else 1))
        order = np.lexsort((owner, term))
        self.owner, self.impact = owner[order], impact[order]
        self.first = np.searchsorted(term[order], np.arange(len(self.words) + 1))
        self.least = np.zeros(len(every))
        essential = spread <= max(1, len(every) // 20)
        need = np.zeros(len(every))
        bounds = np.searchsorted(owner, np.arange(len(every) + 1))
        for item, (_, words, _) in enumerate(self.items):
            mine = np.arange(bounds[item], bounds[item + 1])
            missing = int((1 - LEAST_OVERLAP) * len(shingles(words)) + 1e-9)
            self.least[item] = np.sort(impact[mine])[:max(len(mine) - missing, 1)].sum() - 1e-9
            need[item] = self.least[item] - impact[mine][~essential[term[mine]]].sum()
            if need[item] <= 0:
                essential[term[mine]] = True
        for item in np.flatnonzero(need <= 0):
            need[item] = self.least[item]
        self.need = float(need.min()) if len(need) else np.inf
        greatest = np.zeros(len(self.words))
        np.maximum.at(greatest, term, impact)
        self.essential, self.bound = self.words[essential], greatest[essential]
        self.maybe = np.zeros(1 << 16, dtype=bool)
        self.maybe[(self.essential & np.uint64(0xFFFF)).astype(np.int64)] = True
        blocks = -(-len(every) // BLOCK_ITEMS)
        self.block_impact = np.zeros((len(self.words), blocks), dtype=np.float32)
        np.maximum.at(self.block_impact, (term, owner // BLOCK_ITEMS), np.nextafter(impact.astype(np.float32), np.inf))
        self.block_least = np.array([self.least[k * BLOCK_ITEMS:(k + 1) * BLOCK_ITEMS].min() for k in range(blocks)])

    def passages(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts and first words of the passages with enough essential words.
        Passages are twice as long as the longest item and overlap by half."""
        near = np.flatnonzero(self.maybe[(words & np.uint64(0xFFFF)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.essential, words[near]), max(len(self.essential) - 1, 0))
        hit = self.essential[found] == words[near]
        near, weight = near[hit], self.bound[found[hit]]
        text = np.searchsorted(bounds, near, side="right") - 1
        step = (near - bounds[text]) // self.longest
        # A word lies in the passage that starts in its step and the one before.
        keys = np.concatenate((text * (1 << 40) + step, (text * (1 << 40) + step - 1)[step > 0]))
        passage, where = np.unique(keys, return_inverse=True)
        sums = np.bincount(where, np.concatenate((weight, weight[step > 0])), minlength=len(passage))
        passage = passage[sums >= self.need - 1e-6]
        return passage >> 40, bounds[passage >> 40] + (passage & ((1 << 40) - 1)) * self.longest

    def search(self, words: np.ndarray) -> Iterator[tuple[int, float, float]]:
        """``(item, score, overlap)`` of every item that the words hold."""
        distinct = np.unique(words)
        found = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        terms = found[self.words[found] == distinct]
        open_blocks = self.block_impact[terms].sum(axis=0) >= self.block_least - 1e-3
        if not open_blocks.any():
            return
        sizes = self.first[terms + 1] - self.first[terms]
        postings = np.arange(sizes.sum()) + np.repeat(self.first[terms] - np.cumsum(sizes) + sizes, sizes)
        postings = postings[open_blocks[self.owner[postings] // BLOCK_ITEMS]]
        scores = np.bincount(self.owner[postings], self.impact[postings], minlength=len(self.items))
        for place in np.flatnonzero((scores >= self.least) & (scores > 0)):
            item, text, parts = self.items[place]
            overlap = shingle_share(text, words)
            if overlap >= LEAST_OVERLAP and all(shingle_share(part, words) >= LEAST_PART for part in parts):
                yield item, float(scores[place]), overlap


def _found_items(index: ItemIndex, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, float]]:
    """Greatest overlap and score of every item in every text."""
    words, bounds = word_hashes(data, offsets)
    best: dict[tuple[int, int], tuple[float, float]] = {}
    for text, first in zip(*(column.tolist() for column in index.passages(words, bounds))):
        passage = words[first:min(first + 2 * index.longest, bounds[text + 1])]
        for item, score, overlap in index.search(passage):
            best[text, item] = max(best.get((text, item), (0.0, 0.0)), (overlap, score))
    return best


def _search_batches(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        best = _found_items(shared.value, data, offsets)
        if best:
            texts = pa.array([text for text, _ in best])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(texts), pa.array([item for _, item in best], pa.int64()),
                 pa.array([score for _, score in best.values()]), pa.array([share for share, _ in best.values()])],
                names=["doc_id", "item_id", "score", "overlap"])


def _clean_batches(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_slices(batches):
        clean = np.ones(rows.num_rows, dtype=bool)
        clean[[text for text, _ in _found_items(shared.value, data, offsets)]] = False
        yield rows.filter(pa.array(clean))


def _shared_indexes(items: DataFrame) -> Iterator:
    """Broadcast indexes of about ``SHARD_BYTES`` of item text each, so that
    their size is bounded whatever the number of items."""
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // SHARD_BYTES)
    for shard in range(shards):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == shard).orderBy("item_id", "text").collect()
        index = ItemIndex([row.item_id for row in mine], [row.text for row in mine])
        if index.longest:
            yield items.sparkSession.sparkContext.broadcast(index)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, overlap)`` for every row of ``docs(doc_id,
    text)`` and each of ``items(item_id, text)`` that it contains.

    Null texts and texts without words match nothing; rows that repeat are
    reported each.
    """
    schema = column_types(docs, ["doc_id"]) + ", item_id long, score double, overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for shared in _shared_indexes(items):
        found = found.union(docs.select("doc_id", "text").mapInArrow(partial(_search_batches, shared), schema))
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` contains none of ``items(item_id,
    text)``, with all their columns.  Each row is judged by its own text, so ids
    may be null or repeat; null and empty texts stay."""
    for shared in _shared_indexes(items):
        docs = docs.mapInArrow(partial(_clean_batches, shared), docs.schema)
    return docs
