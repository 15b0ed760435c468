"""Array helpers for texts that are laid end to end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all runs [start, start + length), end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def stable_order(numbers: np.ndarray) -> np.ndarray:
    """Stable order of numbers from 0 on; those below 65,536 are counted into place instead of compared."""
    return np.argsort(numbers.astype(np.uint16) if numbers.max(initial=0) < 1 << 16 else numbers, kind="stable")


class SliceHashes:
    """64-bit hashes of slices of a byte array, from one pass over its bytes.

    A long sum of powers modulo 2^64 is the same for some different texts,
    whatever the base. So slices longer than PART are hashed in parts, and the
    scrambled hashes of the parts in the same way.
    """

    BASE = 0x9E3779B97F4A7C15
    PART = 64

    def __init__(self) -> None:
        self.values = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if len(self.powers) <= size:
            n = 2 * size + 1
            inverse = pow(self.BASE, -1, 1 << 64)
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(n, self.BASE, np.uint64)])
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(n, inverse, np.uint64)])

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each slice [start, end) of bytes."""
        self._reach(len(data))
        return self._mixed(self.values[data], starts, ends)

    def of_all(self, data: np.ndarray, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each place that has so many."""
        self._reach(len(data))
        sums = self._sums(self.values[data])
        h = sums[width:] - sums[:-width]
        h *= self.inverses[:len(h)]
        h += np.uint64(width)
        return self._stirred(h)

    def of_windows(self, values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash of the ``width`` 64-bit values from each start."""
        return self.of_values(values, starts, starts + width)

    def of_values(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each slice [start, end) of 64-bit values."""
        self._reach(len(values))
        return self._mixed(values, starts, ends)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(values * self.powers[:len(values)])]

    def _mixed(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._reach(len(values))
        sums, lengths = self._sums(values), ends - starts
        h = self._stirred((sums[ends] - sums[starts]) * self.inverses[starts] + lengths.astype(np.uint64))
        long = np.flatnonzero(lengths > self.PART)
        if len(long):
            counts = -(-lengths[long] // self.PART)
            stops = np.cumsum(counts)
            begins = np.repeat(starts[long], counts) + self.PART * ragged(np.zeros(len(long), np.int64), counts)
            parts = self._mixed(values, begins, np.minimum(begins + self.PART, np.repeat(ends[long], counts)))
            h[long] = self._mixed(parts, stops - counts, stops)
        return h

    @staticmethod
    def _stirred(h: np.ndarray) -> np.ndarray:
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def slices(texts: pa.Array, most: int = 1 << 20) -> Iterator[list[str]]:
    """Texts of a column in order, some at a time: up to about ``most`` characters, or one text that is longer."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


#: Bytes that separate words.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x9, 0xE)]] = True


def word_bounds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one array, the start and end of every word in it, and the number of words of each text."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    blank = BLANK[data]
    starts = np.flatnonzero(~blank & np.r_[True, blank[:-1]]) if len(data) else np.array([], np.int64)
    ends = np.flatnonzero(blank & ~np.r_[True, blank[:-1]]) if len(data) else np.array([], np.int64)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return data, starts, ends, np.diff(np.searchsorted(starts, bounds))


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Words of each text with one space between them; ``counts`` says how many words belong to each text."""
    lengths = ends - starts + 1
    out = data[ragged(starts, lengths)]
    stops = np.cumsum(lengths)
    out[stops - 1] = 0x20
    bounds = np.r_[0, stops][np.r_[0, np.cumsum(counts)]]
    whole = out.tobytes()
    return [whole[a:max(a, b - 1)] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def remaining_texts(data: np.ndarray, starts: np.ndarray, gone: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Each text without the words that are gone, every other word with the white space after it."""
    lengths = np.diff(np.r_[starts, len(data)]) * ~gone
    whole = data[ragged(starts, lengths)].tobytes()
    bounds = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(counts)]].tolist()
    return [whole[a:b].rstrip(b" \t\n\r\v\f") for a, b in zip(bounds, bounds[1:])]
