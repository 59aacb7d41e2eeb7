"""Words, lines and characters of many texts at once, as numpy arrays over an Arrow buffer.

Words are runs of bytes other than the ASCII blanks (space, and 0x09 to 0x0D).
They are found by comparing each byte with its neighbour, and hashed by one
multiplication per byte, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NEWLINE = 0x0A
#: An odd number whose powers weigh the bytes of a hashed stretch, and the steps that mix its sum.
WEIGHT, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1_000_000


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a binary ``text`` column into parts of about ``most`` bytes of text, or one row."""
    sizes = np.concatenate(([0], np.cumsum(Texts(batch["text"]).sizes)))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + most)))
        yield batch.slice(start, end - start)
        start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ values >> np.uint64(32)) * MIX
    values = (values ^ values >> np.uint64(32)) * MIX
    return values ^ values >> np.uint64(32)


class Texts:
    """The texts of a binary Arrow array; a null text counts as empty."""

    def __init__(self, column: pa.Array):
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
        offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
            if len(column) else np.zeros(1, np.int64)
        self.raw = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.sizes = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.sizes)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.offsets])

    def text_of(self, places: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte position."""
        return np.searchsorted(self.offsets, places, "right") - 1

    def _stretches(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes ``inside``, which never span two texts."""
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.offsets] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        return np.flatnonzero(after & (~before | cut)), np.flatnonzero(before & (~after | cut))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word."""
        return self._stretches(~BLANK[self.raw])

    @cached_property
    def word_text(self) -> np.ndarray:
        return self.text_of(self.words[0])

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every line with at least one byte, without its line feed."""
        return self._stretches(self.raw != NEWLINE)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, raw: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each stretch, which depends on its bytes alone."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        sizes = ends - starts
        first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        powers = np.multiply.accumulate(np.full(int(sizes.max()), WEIGHT))
        values = (self.raw if raw is None else raw)[place + np.repeat(starts, sizes)]
        return mixed(np.add.reduceat((values.astype(np.uint64) + np.uint64(1)) * powers[place], first))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    several, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    several[order[1:][equal]] = several[order[:-1][equal]] = True
    later[order[1:][equal]] = True
    return several, later
