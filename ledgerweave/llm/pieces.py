"""SentencePiece encoding with byte offsets into the original text.

Text is normalised by the character map compiled into the model: at each
position the longest prefix the map knows is replaced, and every byte of the
result remembers the source bytes it came from.  The model's pieces are then
found in the normalised text and projected back over that alignment, so every
encoding comes with the source bytes of its pieces.

In models that split at white space no piece has a space mark after another
character, so the text can be encoded one space-led segment at a time.  A
corpus repeats its segments, so each task keeps the ids of those it has
used lately (about ``KEPT_SEGMENTS``) and asks the sentencepiece library for new ones.
"""

from __future__ import annotations

import hashlib
import re
import struct
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from .textarrays import column_types

KEPT_SEGMENTS = 250_000
TOGETHER = 64
MARK = "▁"
_MARKED = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class CharacterMap:
    """The compiled map of a model: a double-array trie and its replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix at a position."""
        if not self.units:
            return None
        node, found = self._child(0), None
        for place in range(at, len(text)):
            node ^= text[place]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[place]:
                break
            node ^= (unit >> 10) << ((unit & 0x200) >> 6)
            if unit & 0x100:
                start = self.units[node] & 0x7FFFFFFF
                found = place + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)


class PieceEncoder:
    """Encodes texts as the sentencepiece library does, keeping byte offsets."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.splits = not any(MARK in piece.piece.lstrip(MARK) for piece in proto.pieces)
        self.sizes = np.array([1 if piece.type == piece.BYTE else len(piece.piece.encode())
                               for piece in proto.pieces], dtype=np.int64)
        self.reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same vocabulary for text that is normalised already.
        rules.precompiled_charsmap, rules.add_dummy_prefix = b"", False
        rules.remove_extra_whitespaces = False
        self.segments = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.leads = [piece.piece.startswith(MARK) for piece in proto.pieces]
        self.anchor = self.segments.encode("a")
        # Ids by segment, as the bytes of 32-bit numbers, and the decoded text
        # where it isn't the segment itself after a space.
        self.kept: dict[str, bytes] = {}
        self.aged: dict[str, bytes] = {}
        self.changed: dict[str, str] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its UTF-8 bytes and its end,
        the source byte where the characters behind it begin."""
        if not self.map.units and not self.squeeze:
            return self._mark_spaces(text)
        source, out, origin = text.encode(), [], []
        mark = MARK.encode()
        at, after_space = 0, self.squeeze
        while at < len(source):
            known = self.map.longest(source, at)
            if known is None:
                lead = source[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                known = size, source[at:at + size]
            size, new = known
            new = new.decode()
            if self.squeeze:
                new = new.lstrip(" ") if after_space else new
                after_space = new.endswith(" ") if new else after_space
            new = new.encode().replace(b" ", mark)
            out.append(new)
            origin += [at] * len(new)
            at += size
        joined = b"".join(out)
        while self.squeeze and joined.endswith(mark):
            joined, origin = joined[:-len(mark)], origin[:-len(mark)]
            at = origin[-1] + 1 if not joined else at
        if joined and self.prefix:
            joined, origin = mark + joined, [origin[0]] * len(mark) + origin
        return joined.decode(), np.array([*origin, len(source)], dtype=np.int64)

    def _mark_spaces(self, text: str) -> tuple[str, np.ndarray]:
        """``normalise`` for an empty map, which changes nothing but spaces."""
        source = np.frombuffer(text.encode(), np.uint8)
        heads = np.maximum.accumulate(np.where(source & 0xC0 != 0x80, np.arange(len(source)), 0))
        origin = np.repeat(heads, np.where(source == 0x20, len(MARK.encode()), 1))
        lead = MARK if text and self.prefix else ""
        return lead + text.replace(" ", MARK), np.concatenate(
            (np.zeros(len(lead.encode()), np.int64), origin, [len(source)]))

    def _cut(self, normalised: str) -> list[str]:
        return _MARKED.findall(normalised) if self.splits else [normalised] if normalised else []

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, str]:
        """Ids, piece bounds and decoded text.

        Piece ``i`` covers the source bytes from ``bounds[i]`` to ``bounds[i + 1]``.
        Where several pieces spell one character, the last one has its bytes;
        the added leading mark has none.
        """
        normalised, origin = self.normalise(text)
        if self.splits and self.prefix and normalised:
            parts = (normalised[1:].split(MARK) if MARK + MARK not in normalised
                     else [part[1:] for part in self._cut(normalised)])
            self._learn(set(parts))
            ids = np.frombuffer(b"".join(map(self.kept.__getitem__, parts)), np.int32)
            if self.changed and not self.changed.keys().isdisjoint(parts):
                decoded = "".join([self.changed.get(part, " " + part) for part in parts])[1:]
            else:
                decoded = " ".join(parts)
        else:
            ids = np.array([i for part in self.segments.encode(self._cut(normalised), num_threads=1)
                            for i in part], dtype=np.int32)
            decoded = self.reader.decode(ids.tolist())
        ends = np.concatenate(([0], np.cumsum(self.sizes[ids])))
        return ids, origin[ends], decoded

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(id, first source byte, end)`` of every piece."""
        ids, bounds, _ = self.encode(text)
        return list(zip(ids.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()))

    def _learn(self, parts: set[str]) -> None:
        """Encode and decode the segments not kept yet; a key lacks its first mark."""
        if len(self.kept) > KEPT_SEGMENTS:
            self.kept, self.aged = {}, self.kept
            self.changed = {part: self.changed[part] for part in self.changed if part in self.aged}
        plain, marked = [], []
        for part in parts.difference(self.kept):
            if part in self.aged:
                self.kept[part] = self.aged[part]
            else:
                (marked if MARK in part or not part else plain).append(part)
        for part in marked:
            ids = self.segments.encode(MARK + part)
            self.kept[part] = array("i", ids).tobytes()
            if self.segments.decode([*self.anchor, *ids])[1:] != " " + part:
                self.changed[part] = self.segments.decode([*self.anchor, *ids])[1:]
        # Plain segments have one mark each, at their start, so a run of them
        # can share a call and be told apart again.
        for at in range(0, len(plain), TOGETHER):
            some = plain[at:at + TOGETHER]
            ids = self.segments.encode(MARK + MARK.join(some))
            surfaces = self.segments.decode([*self.anchor, *ids]).split(" ")[1:]
            heads = [place for place, i in enumerate(ids) if self.leads[i]]
            self.kept.update(zip(some, [array("i", ids[first:end]).tobytes() for first, end in
                                        zip(heads, [*heads[1:], len(ids)])], strict=True))
            if surfaces != some:
                self.changed.update((part, " " + surface) for part, surface in
                                    zip(some, surfaces, strict=True) if part != surface)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256):
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            yield part, [text or "" for text in part.column("text").to_pylist()]


def _digest_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(model.value)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    joined = lambda numbers: ",".join(map(str, numbers.tolist()))
    for part, texts in _slices(batches):
        found = [(len(ids), sha(joined(ids)), sha(joined(bounds)), sha(decoded))
                 for ids, bounds, decoded in map(encoder.encode, texts)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(column) for column in zip(*found))],
            names=["doc_id", "n_tokens", "ids_sha256", "bounds_sha256", "decoded_sha256"])


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count and hashes of the ids, the piece bounds (both joined by
    commas) and the decoded text of every row of ``docs(doc_id, text)``; null
    and empty texts have no tokens and the one bound 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_digest_batches, shared), column_types(docs, ["doc_id"])
        + ", n_tokens long, ids_sha256 string, bounds_sha256 string, decoded_sha256 string")


def _encode_batches(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(model.value)
    for part, texts in _slices(batches):
        ids, bounds, decoded = zip(*map(encoder.encode, texts))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(map(len, ids), pa.int64()),
             pa.array(ids, pa.list_(pa.int32())),
             pa.array([places.astype(np.int32) for places in bounds], pa.list_(pa.int32())),
             pa.array([mine == text for mine, text in zip(decoded, texts)])],
            names=["doc_id", "n_tokens", "ids", "bounds", "decoded_equal"])


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids, bounds, decoded_equal)`` of every row of
    ``docs(doc_id, text)``.

    Token ``i`` covers the bytes of the UTF-8 text from ``bounds[i]`` to
    ``bounds[i + 1]``, counted from 0; ``decoded_equal`` tells whether decoding
    the ids gives the text back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, shared), column_types(docs, ["doc_id"])
        + ", n_tokens long, ids array<int>, bounds array<int>, decoded_equal boolean")
