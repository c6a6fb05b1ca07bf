"""Texts of an Arrow batch as flat byte arrays, and word spans within them.

The operators that read every byte of a corpus work on whole batches at once:
one array of UTF-8 bytes plus the offset at which each text starts.  Batches
are cut into slices of about a megabyte so that the arrays derived from them
(eight bytes per input byte, several at a time) stay small whatever the batch
size; a single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Letters and digits in lower case; every other ASCII byte separates words.
FOLD = np.full(256, 0x20, dtype=np.uint8)
for _byte in (*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)):
    FOLD[_byte] = LOWER[_byte]

#: Space and the control characters from tab to carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {base: np.ones(1, dtype=np.uint64) for base in (_BASE, _INVERSE)}


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64, kept for later calls."""
    have = _powers[base]
    if len(have) < count:
        steps = np.full(max(count, 2 * len(have)), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into ``(rows, bytes, offsets)``; null texts count as empty.

    The texts of ``rows`` are ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield (batch.slice(first, last - first), data[ends[first]:ends[last]],
                   ends[first:last + 1] - ends[first])
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without white space), and how many
    words lie before each text; words never cross texts."""
    inside = ~WHITE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    heads, tails = offsets[full], offsets[full + 1] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, wherever the span lies."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes, one per start."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * powers(_INVERSE, len(data) + 1)[:len(data) - length + 1])


def column_types(frame, names) -> str:
    """DDL of the named columns of a frame, for the schema of a batch function."""
    fields = {field.name: field.dataType.simpleString() for field in frame.schema.fields}
    return ", ".join(f"`{name}` {fields[name]}" for name in names)
