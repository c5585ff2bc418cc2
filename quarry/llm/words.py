"""Words of many texts at once, as numpy arrays.

A batch of texts is one byte buffer with offsets, the layout Arrow already has.
Words are found and hashed over the whole buffer, so no Python code runs per
word. Words are maximal runs of bytes other than space and ``\\t`` to ``\\r``;
a text's end also ends its last word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIME = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_PRIME_INVERSE = pow(_PRIME, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Letters in lower case (ASCII only), other ASCII characters but digits as spaces.
FOLD = np.array(
    [b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8
)

SLICE_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(
    batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of rows holding at most ``limit`` bytes of ``column``.

    A single longer text forms a slice of its own; no text is cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Words of a run of texts, in text order.

    ``doc`` is the row of each word's text, ``first`` the index of each text's
    first word (one more entry than texts), ``start`` and ``end`` byte positions
    in ``buffer``.
    """

    buffer: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        n = len(self.buffer)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.buffer] * _powers(_PRIME, n), out=sums[1:])
        back = _powers(_PRIME_INVERSE, n + 1)
        return mix((sums[self.end] - sums[self.start]) * back[self.start])


def split_words(texts: pa.Array, fold: bool = False) -> Words:
    """Find the words of every text; a null text has none.

    With ``fold``, letter case and punctuation don't count.
    """
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    buffer = raw[offsets[0] : offsets[-1]]
    buffer = FOLD[buffer] if fold else buffer
    bounds = offsets - offsets[0]
    if texts.null_count:
        return _with_null_texts(texts, buffer, bounds)
    return _split(buffer, bounds)


def _with_null_texts(texts: pa.Array, buffer: np.ndarray, bounds: np.ndarray) -> Words:
    # A null row may still span bytes in the buffer; those are no text.
    kept = buffer.copy()
    for row in np.flatnonzero(texts.is_null().to_numpy(zero_copy_only=False)):
        kept[bounds[row] : bounds[row + 1]] = 32
    return _split(kept, bounds)


def _split(buffer: np.ndarray, bounds: np.ndarray) -> Words:
    inside = np.zeros(len(buffer) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[buffer]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = bounds[1:-1]
    cuts = cuts[cuts < len(buffer)]
    begins[cuts] |= inside[cuts]
    ends = inside[:-1] & ~inside[1:]
    before = cuts[cuts > 0] - 1
    ends[before] |= inside[before]
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(buffer, start, np.flatnonzero(ends) + 1, doc, first)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive values, by doubling; shorter than the input by ``length - 1``."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out, done = np.full(n, length, dtype=np.uint64), 0
    power, size = hashes, 1
    while True:
        if length & size:
            out = mix(out * np.uint64(_PRIME) + power[done : done + n])
            done += size
        if done == length:
            return out
        power = mix(power[:-size] * np.uint64(_PRIME) + power[size:]) if len(power) > size else power
        size *= 2
