"""Equal strings of a text, found in its suffix array."""

from __future__ import annotations

import numpy as np

#: Bytes that the first sort compares; every further one doubles them.
FIRST = 8


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their keys, and whether the key there differs from the one before."""
    n = len(keys)
    bits = np.uint64(n.bit_length())
    if int(keys.max()).bit_length() + int(bits) <= 64:
        both = np.sort(keys << bits | np.arange(n, dtype=np.uint64))
        order, keys = (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), both >> bits
    else:
        order = np.argsort(keys)
        keys = keys[order]
    return order, np.r_[True, keys[1:] != keys[:-1]]


def suffix_order(text: np.ndarray, length: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``places`` by the ``length`` bytes from each, and whether these differ from those of the place before.

    After its end the text goes on at its start. Ranks by some bytes give the
    order by up to twice as many; the last step adds just those that are
    missing, so equal ranks mean equal strings, and looks at ``places`` only.
    """
    compared = min(FIRST, length)
    keys = np.zeros(len(text), np.uint64)
    for k in range(compared):
        keys = keys << np.uint64(8) | np.roll(text, -k)
    while compared < length:
        order, new = _sorted(keys)
        ranks = np.empty(len(text), np.uint64)
        ranks[order] = np.cumsum(new) - 1
        step = min(compared, length - compared)
        keys = ranks << np.uint64(len(text).bit_length()) | np.roll(ranks, -step)
        compared += step
    return _sorted(keys[places])


def starts_earlier(text: np.ndarray, docs: np.ndarray, length: int, places: np.ndarray | None = None) -> np.ndarray:
    """Whether the ``length`` bytes from each of ``places`` (default: all) also start at one with a smaller number in ``docs``.

    ``docs`` has one number for each of the places.
    """
    places = np.arange(len(text)) if places is None else places
    if not len(places):
        return np.array([], bool)
    order, new = suffix_order(text, length, places)
    docs, classes = docs[order], np.flatnonzero(new)
    least = np.minimum.reduceat(docs, classes)
    found = np.empty(len(places), bool)
    found[order] = docs > np.repeat(least, np.diff(np.r_[classes, len(places)]))
    return found
