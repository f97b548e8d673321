"""Words, lines and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

A Spark task hands over Arrow string columns. Cutting them into blocks of a
few megabytes and working on the raw bytes finds every word of every text
with a handful of array passes, at a small fixed cost per byte and with
memory bounded by the block size (or by one text, when that is longer).

Words are runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Null texts read as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fillmark.functions.shipping import ship_by_value

ship_by_value(__name__)

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of their bits can serve as a bucket number."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            inverse = pow(_BASE, -1, 1 << 64)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up, self.down


_POWERS = _Powers()


class TextBlock:
    """Consecutive texts of one column: their bytes, and lazily their words and hashes.

    ``starts`` has one entry more than there are texts; text ``i`` is
    ``data[starts[i]:starts[i + 1]]``. Word arrays are in reading order.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data = data
        self.starts = starts

    def __len__(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def _word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        inside = ~_IS_SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begins, ends = self.starts[:-1], self.starts[1:]
        full = ends > begins
        first[begins[full]] = inside[begins[full]]
        last[ends[full] - 1] = inside[ends[full] - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def word_starts(self) -> np.ndarray:
        return self._word_edges[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._word_edges[1]

    @cached_property
    def first_words(self) -> np.ndarray:
        """Per text the number of its first word, and after the last text the number of all words."""
        return np.searchsorted(self.word_starts, self.starts)

    @property
    def words_per_text(self) -> np.ndarray:
        return np.diff(self.first_words)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.words_per_text)

    @cached_property
    def _prefix_hashes(self) -> np.ndarray:
        up, _ = _POWERS.upto(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=sums[1:])
        return sums

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, the same wherever the span lies."""
        sums = self._prefix_hashes
        _, down = _POWERS.upto(len(self.data) + 1)
        return mix((sums[ends] - sums[starts]) * down[starts])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.word_starts, self.word_ends)

    def count_per_text(self, chosen: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in ``chosen`` (one flag a byte)."""
        return np.diff(np.searchsorted(np.flatnonzero(chosen), self.starts))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """Cut a string column into blocks of at most ``limit`` bytes: (first row, row after the last, block).

    A longer text makes a block of its own; no text is ever cut.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        after = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1)
        after = min(after, len(column))
        yield row, after, TextBlock(data[starts[row] : starts[after]], starts[row : after + 1] - starts[row])
        row = after
