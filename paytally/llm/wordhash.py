"""Hashing every word of many texts at once with numpy.

Words are maximal runs of bytes other than space and the control characters
0x09 to 0x0D.  A short word's hash is a polynomial over its bytes, taken from
one pass over the whole Arrow buffer, so no Python object is made per word.
Polynomials modulo 2**64 can be equal for different long words, so these are
hashed one by one with XXH3.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text bytes hashed at a time; bounds the memory of the numpy arrays.
SLICE_BYTES = 2 << 20
# Words over this many bytes are hashed one by one.
LONG_WORD_BYTES = 64

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=_U) * _STEP)
_BYTE[_SPACE] = 0


class Powers:
    """Powers of an odd multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, _U), np.ones(1, _U)]

    def get(self, n: int) -> list[np.ndarray]:
        for i, base in enumerate(self.bases):
            while len(self.tables[i]) < n:
                old = self.tables[i]
                self.tables[i] = np.concatenate([old, old * _U(pow(base, len(old), 1 << 64))])
        return self.tables


_BYTE_POWERS = Powers(0xD6E8FEB86659FD93)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row slices of about ``limit`` bytes of text, at least one row each."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and how many words each text has (null: none)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    lo, hi = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    if hi == lo:
        return np.zeros(0, _U), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[lo:hi]
    bounds = offsets - lo
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, _U), np.zeros(len(texts), np.int64)
    up, down = _BYTE_POWERS.get(len(data))
    terms = _BYTE[data]
    terms *= up[:len(data)]
    hashes = mix(np.add.reduceat(terms, starts) * down[starts])
    nexts = np.append(starts[1:], len(data))
    for i in np.flatnonzero(nexts - starts > LONG_WORD_BYTES).tolist():
        word = data[starts[i]:nexts[i]].tobytes().split(None, 1)[0]
        if len(word) > LONG_WORD_BYTES:
            hashes[i] = xxhash.xxh3_64_intdigest(word)
    hashes[hashes == 0] = 1
    return hashes, np.diff(np.searchsorted(starts, bounds))
