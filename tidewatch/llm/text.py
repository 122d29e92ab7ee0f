"""Words, shingles and windows of Arrow text batches, found with numpy over the UTF-8 bytes.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. Words, lines and windows are told apart by 64-bit hashes: a polynomial hash
over the bytes, finished with a mixer. Memory follows the slice of text at hand (a few MB, or
one long document), never the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a single longer document makes a slice of its own.
SLICE_BYTES = 2 << 20

_U = np.uint64
_BYTES = np.arange(256)
SPACE = np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes that begin a code point.
LEAD = (_BYTES & 0xC0) != 0x80
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(0x9E3779B97F4A7C15))
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Weights of a window's words, by place.
_PLACES = mix(np.arange(1001, 1065, dtype=np.uint64) * _U(0x9E3779B97F4A7C15)) | _U(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_tables: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, kept for slices of the usual size."""
    if not _tables:
        _tables.extend((_powers(_BASE, SLICE_BYTES), _powers(_BASE_INVERSE, SLICE_BYTES)))
    return _tables if n <= SLICE_BYTES else [_powers(_BASE, n), _powers(_BASE_INVERSE, n)]


@dataclass
class TextSlice:
    """Neighbouring texts of a batch: their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    _prefix: list = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextSlice:
        """The same texts with A-Z in lower case."""
        return TextSlice(self.first, LOWER[self.data], self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes between each start and end; equal bytes have equal hashes."""
        if not self._prefix:
            powers, inverse = _power_tables(len(self.data))
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_VALUES[self.data] * powers[: len(self.data)], out=sums[1:])
            self._prefix.extend((sums, inverse))
        sums, inverse = self._prefix
        return mix((sums[ends] - sums[starts]) * inverse[starts])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each text the index of its first word."""
        solid = ~SPACE[self.data]
        starts, ends = solid.copy(), solid.copy()
        starts[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        starts[inner] = solid[inner]
        ends[inner - 1] = solid[inner - 1]
        first = np.flatnonzero(starts)
        return first, np.flatnonzero(ends) + 1, np.searchsorted(first, self.offsets)

    def counts(self, wanted: np.ndarray) -> np.ndarray:
        """For each text the number of its bytes that the table ``wanted`` marks."""
        return self.sums(wanted[self.data])

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """For each text the number of marked bytes."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``limit`` bytes; null texts count as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield TextSlice(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` neighbouring words (none if there are fewer words)."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    last = len(words) - size + 1
    total = words[:last] * _PLACES[0]
    for k in range(1, size):
        total = total + words[k : last + k] * _PLACES[k]
    return mix(total)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct word shingles; a shorter text is one shingle, a text without words none."""
    if 0 < len(words) < size:
        return windows(words, len(words))
    found = np.sort(windows(words, size))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle set of every text of a batch, with A-Z lowered."""
    for part in text_slices(column):
        low = part.lowered()
        starts, ends, first = low.words()
        words = low.hashes(starts, ends)
        for k in range(len(part)):
            yield part.first + k, shingles(words[first[k] : first[k + 1]], size)
