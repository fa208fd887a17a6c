"""Byte-level helpers shared by the text operators: blocks of documents as NumPy arrays.

Arrow batches of documents are cut into blocks of bounded size (one long
document may fill a block alone), and each block is handled with whole-array
operations.  Fingerprints are 64-bit polynomial hashes taken from running
sums, so the fingerprint of any byte or word range costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19
#: Rows turned into Python objects at a time; an Arrow batch may hold tens of megabytes of text.
ROWS = 256

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(rows: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """A batch or column as views of at most ``ROWS`` rows."""
    return (rows.slice(start, ROWS) for start in range(0, len(rows), ROWS))


def blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Rows of (id, binary text) batches as lists, at most ``limit`` bytes each unless one text is longer."""
    ids, texts, size = [], [], 0
    for part in (part for batch in batches for part in slices(batch)):
        for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            text = text or b""
            if texts and size + len(text) > limit:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(key)
            texts.append(text)
            size += len(text)
    if texts:
        yield ids, texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can order or bucket."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


_known_powers = [np.ones(1, np.uint64)] * 2


def _powers(n: int) -> list[np.ndarray]:
    """The powers of the base and of its inverse, at least ``n`` of each; the longest made so far are kept."""
    if len(_known_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(1 << (n - 1).bit_length(), base, np.uint64)
            factors[0] = 1
            _known_powers[i] = np.cumprod(factors)
    return _known_powers


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


class RangeHash:
    """Fingerprints of ranges of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> RangeHash:
        return cls(_BYTE_VALUES[data])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self, width: int) -> np.ndarray:
        """The fingerprint of every range of ``width`` values, by start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes for which the 256-entry table ``is_word`` holds."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True inside the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Everything but space and the control characters 0x09 to 0x0D.
NON_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def joined(texts: list[bytes], gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one array, each followed by ``gap`` line feeds, and their starts with the total length last."""
    sizes = np.fromiter((len(t) + gap for t in texts), np.int64, len(texts))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return np.frombuffer((b"\n" * gap).join([*texts, b""]), np.uint8), offsets


def once(function):
    """Keep the optimizer from copying a costly function into filters and projections that use its result."""
    return function.asNondeterministic()


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a Spark schema given as DDL."""
    return to_arrow_schema(StructType.fromDDL(ddl))
