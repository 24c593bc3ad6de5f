"""Hashing the words of whole Arrow text columns with numpy.

Every word becomes a 64-bit hash in a few vector operations over the column's
UTF-8 bytes; no Python string is made for a word. Two different words share a
hash with a chance of about 2**-58, which all callers accept as equality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time, which bounds the temporary arrays of a task. One
# longer text still forms one slice.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1


def byte_values(is_word) -> np.ndarray:
    """A random 64-bit value for each byte of a word, A-Z as a-z; 0 for separators."""
    values = np.random.default_rng(20240229).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
    values[65:91] = values[97:123]
    keep = np.array([is_word(b) for b in range(256)])
    keep[65:91] = keep[97:123]
    return np.where(keep, values, np.uint64(0))


# Words are runs of anything but white space.
SPACE_SEPARATED = byte_values(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_values(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that a slice's texts hold about ``size`` bytes."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


class ByteHasher:
    """Polynomial hashes of byte strings over a table of byte values; make one in each task."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        """Make n powers of the base and of its inverse, modulo 2**64."""
        size = 1 << max(21, (n - 1).bit_length())
        powers = []
        for step in (_BASE, pow(_BASE, -1, 1 << 64)):
            out = np.ones(size, np.uint64)
            done = 1
            while done < size:
                out[done : 2 * done] = out[:done] * np.uint64(step)
                done, step = 2 * done, step * step & _MASK
            powers.append(out)
        self.up, self.down = powers

    def powered(self, data: np.ndarray) -> np.ndarray:
        """The value of each byte times the power of its place."""
        if len(self.up) < len(data):
            self._grow(len(data))
        return self.values[data] * self.up[: len(data)]


class WordHasher(ByteHasher):
    """Hashes the words whose bytes have a value other than 0."""

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of a column in order, and each row's n + 1 word offsets."""
        data, offsets = text_bytes(texts)
        terms = self.powered(data)
        inside = self.values[data] != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        first[edges] = inside[edges]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        return mixed(np.add.reduceat(terms, starts) * self.down[starts]), np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring word hashes."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mixed(out)
