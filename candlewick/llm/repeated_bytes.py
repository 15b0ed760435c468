"""Removal of byte strings that an earlier document has already.

Equal strings are found in a suffix array (``suffixes``). One
array for a whole corpus fits no machine, so texts are cut into pieces that
meet where they can match: every string of ``length`` bytes belongs to the
anchor inside it, the run of ``length - REACH + 1`` bytes with the smallest hash, and equal strings have
equal anchors. Pieces go to the range of hashes of their anchor, and only if
the corpus has other pieces there. An anchor with more than ``crowd`` different
pieces could fill a task on its own; its strings travel one by one and spread
by their own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import SliceHashes, ragged, slices
from candlewick.llm.chunks import NO_ID, in_chunks, key_ranges
from candlewick.llm.suffixes import starts_earlier

#: Strings of this length that one anchor can lead to; a power of two.
REACH = 32
CROWD = 10_000
#: Bytes that one suffix array takes.
BLOCK_BYTES = 1 << 20

ANCHORS = pa.schema([("key_range", pa.int32()), ("chunk", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
PIECES = pa.schema([("key_range", pa.int32()), ("chunk", pa.int32()), ("bytes", pa.binary()), ("strings", pa.binary()), ("docs", pa.binary()), ("blocks", pa.binary())])
REPLIES = pa.schema([("chunk", pa.int32()), ("key_range", pa.int32()), ("turn", pa.int32()), ("reply", pa.binary())])
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _ranges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(20)) % np.uint64(ranges)).astype(np.int32)


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    cuts = np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]) if len(values) else np.array([0])
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def _replies(replies: pa.Table, turn: int) -> bytes:
    """What all ranges have answered in a turn, in their order."""
    rows = replies.filter(pa.compute.equal(replies.column("turn"), turn)).sort_by("key_range")
    return b"".join(rows.column("reply").to_pylist())


class Pieces:
    """Pieces of the texts of a chunk: ``strings`` strings from ``starts``, in the order of documents."""

    def __init__(self, rows: pa.Table, length: int, ranges: int) -> None:
        self.length, self.ranges, self.hashes = length, ranges, SliceHashes()
        rows = rows.sort_by("doc_id")
        self.ids = rows.column("doc_id").to_numpy()
        #: Where each part of the bytes begins that is hashed at once; no piece lies in two.
        self.parts = [0]
        parts, sizes, found, at = [], [], [], 0
        for texts in slices(rows.column("text")):
            texts = [t.encode() for t in texts]
            parts.append(np.frombuffer(b"".join(texts), np.uint8))
            sizes += [len(t) for t in texts]
            starts, strings, anchors = self._cut(parts[-1], np.array([len(t) for t in texts]))
            found.append((starts + at, strings, anchors, self.hashes.of(parts[-1], starts, starts + strings + length - 1)))
            at += len(parts[-1])
            self.parts.append(at)
        self.data, self.sizes = np.concatenate([np.array([], np.uint8), *parts]), np.array(sizes, np.int64)
        self.starts, self.strings, self.anchors, self.texts = (np.concatenate(c) for c in zip(*found))
        self.first_bytes = np.cumsum(self.sizes) - self.sizes
        self._distinct()

    def _string_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the strings from ``starts``, which ascend; hashing all bytes at once would take many times their size."""
        cuts = np.searchsorted(starts, self.parts)
        return np.concatenate([np.array([], np.uint64), *(self.hashes.of(self.data[lo:hi], starts[a:b] - lo, starts[a:b] - lo + self.length)
                                                          for lo, hi, a, b in zip(self.parts, self.parts[1:], cuts, cuts[1:]) if b > a)])

    def _cut(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of strings and hash of the anchor of each piece."""
        seed = self.length - REACH + 1
        places = ragged(np.cumsum(sizes) - sizes, np.maximum(sizes - self.length + 1, 0))
        if not len(places):
            return places, places, places.astype(np.uint64)
        hashes = self.hashes.of_all(data, seed)
        least, step = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64), 1
        while step < REACH:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        anchors = (least[places] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        cuts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        return places[cuts], np.diff(np.r_[cuts, len(places)]), hashes[anchors[cuts]]

    def _distinct(self) -> None:
        """Keeps the first of equal pieces in ``kept``; ``entry`` leads from each piece to the equal one kept."""
        _, self.kept, self.entry = np.unique(self.texts, return_index=True, return_inverse=True)
        docs = np.searchsorted(self.first_bytes, self.starts, "right") - 1
        self.docs = self.ids[docs]
        self.later = self.docs > self.docs[self.kept][self.entry]

    def anchor_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Anchors with their numbers of different pieces, by range."""
        anchors, counts = np.unique(self.anchors[self.kept], return_counts=True)
        order = np.argsort(_ranges(anchors, self.ranges), kind="stable")
        return anchors[order], counts[order].astype(np.int32)

    def ask_anchors(self, chunk: int) -> pa.Table:
        anchors, counts = self.anchor_counts()
        return pa.Table.from_pylist([{"key_range": int(_ranges(anchors[a:a + 1], self.ranges)[0]), "chunk": chunk, "hashes": anchors[a:b].tobytes(), "counts": counts[a:b].tobytes()}
                                     for a, b in _runs(_ranges(anchors, self.ranges))], ANCHORS)

    def select(self, replies: pa.Table) -> None:
        """Leaves the pieces whose anchor has others; splits those of crowded anchors into single strings."""
        anchors, _ = self.anchor_counts()
        order = np.argsort(anchors)
        state = np.frombuffer(_replies(replies, 1), np.uint8)[order][np.searchsorted(anchors[order], self.anchors)]
        #: Strings that an equal piece of an earlier document has, whether or not anything is sent.
        self.repeated = ragged(self.starts[self.later], self.strings[self.later])
        whole, split = state == 1, state == 2
        singles = ragged(self.starts[split], self.strings[split])
        keys = self._string_hashes(singles)
        self.starts, self.strings = np.r_[self.starts[whole], singles], np.r_[self.strings[whole], np.ones(len(singles), np.int64)]
        self.anchors, self.texts = np.r_[self.anchors[whole], keys], np.r_[self.texts[whole], keys]
        order = np.argsort(self.starts)
        self.starts, self.strings, self.anchors, self.texts = self.starts[order], self.strings[order], self.anchors[order], self.texts[order]
        self._distinct()
        to = _ranges(self.anchors[self.kept], self.ranges)
        #: Entries in the order in which they are sent.
        self.sent = np.lexsort((self.docs[self.kept], to))

    def ask_strings(self, chunk: int) -> pa.Table:
        sent = self.kept[self.sent]
        rows = []
        for a, b in _runs(_ranges(self.anchors[sent], self.ranges)):
            these = sent[a:b]
            rows.append({"key_range": int(_ranges(self.anchors[these[:1]], self.ranges)[0]), "chunk": chunk,
                         "bytes": self.data[ragged(self.starts[these], self.strings[these] + self.length - 1)].tobytes(),
                         "strings": self.strings[these].astype(np.uint8).tobytes(), "docs": self.docs[these].tobytes(),
                         "blocks": (self.anchors[these] & np.uint64(0xFFFF)).astype(np.uint16).tobytes()})
        return pa.Table.from_pylist(rows, PIECES)

    def removed(self, replies: pa.Table) -> np.ndarray:
        """Whether each byte belongs to a string that starts in an earlier document."""
        sent = self.kept[self.sent]
        strings = self.strings[sent]
        found, at = np.zeros(int(strings.sum()), bool), 0
        rows = replies.filter(pa.compute.equal(replies.column("turn"), 2)).sort_by("key_range").column("reply").to_pylist()
        for (a, b), bits in zip(_runs(_ranges(self.anchors[sent], self.ranges)), rows):
            n = int(strings[a:b].sum())
            found[at:at + n] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
            at += n
        first = np.empty(len(sent), np.int64)
        first[self.sent] = np.cumsum(strings) - strings
        answers = found[ragged(first[self.entry], self.strings)] | np.repeat(self.later, self.strings)
        places = np.arange(len(self.data), dtype=np.int32)
        last = np.full(len(places), -self.length, np.int32)
        for starts in (self.repeated, ragged(self.starts, self.strings)[answers]):
            last[starts] = starts
        return places - np.maximum.accumulate(last) < self.length


def _judge_anchors(rows: pa.Table, crowd: int) -> pa.Table:
    """For each anchor: 0 if only one piece has it, 1 if several have, 2 if a crowd has."""
    hashes = [np.frombuffer(h, np.uint64) for h in rows.column("hashes").to_pylist()]
    _, back = np.unique(np.concatenate(hashes), return_inverse=True)
    pieces = np.bincount(back, np.concatenate([np.frombuffer(c, np.int32) for c in rows.column("counts").to_pylist()]))[back]
    state = np.split((pieces > 1).astype(np.uint8) + (pieces > crowd), np.cumsum([len(h) for h in hashes])[:-1])
    return _reply(rows, 1, [s.astype(np.uint8).tobytes() for s in state])


def _reply(rows: pa.Table, turn: int, replies: list[bytes]) -> pa.Table:
    return pa.Table.from_arrays([rows.column("chunk"), rows.column("key_range"), pa.array([turn] * len(rows), pa.int32()), pa.array(replies, pa.binary())], schema=REPLIES)


def _judge_strings(rows: pa.Table, length: int, block_bytes: int) -> pa.Table:
    """One bit for each string of each piece: whether it starts in an earlier document too."""
    column = lambda name, kind: [np.frombuffer(v, kind) for v in rows.column(name).to_pylist()]
    data, strings = np.concatenate(column("bytes", np.uint8)), column("strings", np.uint8)
    docs, blocks = np.concatenate(column("docs", np.int64)), np.concatenate(column("blocks", np.uint16)).astype(np.int64)
    per_row = np.cumsum([int(s.sum(dtype=np.int64)) for s in strings])[:-1]
    strings = np.concatenate(strings).astype(np.int64)
    sizes = strings + length - 1
    starts, first = np.cumsum(sizes) - sizes, np.cumsum(strings) - strings
    block = blocks * -(-len(data) // block_bytes) >> 16
    found, hashes = np.empty(int(strings.sum()), bool), SliceHashes()
    for number in np.unique(block):
        these = np.flatnonzero(block == number)
        text = data[ragged(starts[these], sizes[these])]
        ends = np.cumsum(sizes[these])
        # Of equal pieces, only that of the smallest document goes into the suffix array.
        texts = hashes.of(text, ends - sizes[these], ends)
        order = np.lexsort((docs[these], texts))
        new = np.r_[True, texts[order[1:]] != texts[order[:-1]]]
        kept, entry = order[new], np.empty(len(these), np.int64)
        entry[order] = np.cumsum(new) - 1
        text, of_kept = text[ragged((ends - sizes[these])[kept], sizes[these][kept])], strings[these][kept]
        places = ragged(np.cumsum(sizes[these][kept]) - sizes[these][kept], of_kept)
        earlier = starts_earlier(text, np.repeat(docs[these][kept], of_kept), length, places)
        later = docs[these] > docs[these][kept][entry]
        found[ragged(first[these], strings[these])] = earlier[ragged((np.cumsum(of_kept) - of_kept)[entry], strings[these])] | np.repeat(later, strings[these])
    return _reply(rows, 2, [np.packbits(f).tobytes() for f in np.split(found, per_row)])


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                          crowd: int = CROWD, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Texts without the bytes of any ``length`` consecutive ones that also start in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the remaining bytes end to end, for every
    input row. Strings are judged on the input, so the order of removal does
    not matter, and never reach from one text into another. A null text is
    empty. Rows with equal ids never remove each other's bytes; rows without
    an id come after all others. ``kept`` is binary, as a cut can split a
    character. ``crowd`` and ``block_bytes`` bound what a task holds and never
    change the result.
    """
    if length < REACH:
        raise ValueError(f"length must be at least {REACH}")
    ranges = key_ranges(docs)
    chunks, _ = in_chunks(docs, id_col, text_col)

    def ask_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        return Pieces(rows, length, ranges).ask_anchors(key[0].as_py())

    def ask_strings(key: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        pieces = Pieces(rows, length, ranges)
        pieces.select(replies)
        return pieces.ask_strings(key[0].as_py())

    def remove(key: tuple, rows: pa.Table, replies: pa.Table) -> pa.Table:
        pieces = Pieces(rows, length, ranges)
        pieces.select(replies)
        gone = pieces.removed(replies)
        bounds = np.r_[pieces.first_bytes, len(gone)]
        begins = gone & ~np.r_[False, gone[:-1]]
        begins[pieces.first_bytes[pieces.sizes > 0]] = gone[pieces.first_bytes[pieces.sizes > 0]]
        n_removed, n_spans = (np.diff(np.r_[np.int32(0), np.cumsum(marks, dtype=np.int32)][bounds]) for marks in (gone, begins))
        whole, ends = pieces.data[~gone].tobytes(), np.cumsum(pieces.sizes - n_removed).tolist()
        kept = [whole[a:b] for a, b in zip([0, *ends], ends)]
        return pa.table({"doc_id": pa.array(pieces.ids, mask=pieces.ids == NO_ID), "n_bytes": pieces.sizes, "n_removed": n_removed.astype(np.int64),
                         "n_spans": n_spans.astype(np.int64), "kept": pa.array(kept, pa.binary())})

    asked = "key_range int, chunk int, hashes binary, counts binary"
    sent = "key_range int, chunk int, bytes binary, strings binary, docs binary, blocks binary"
    reply = "chunk int, key_range int, turn int, reply binary"
    crowds = chunks.groupBy("chunk").applyInArrow(ask_anchors, asked).groupBy("key_range").applyInArrow(lambda rows: _judge_anchors(rows, crowd), reply)
    pieces = chunks.groupBy("chunk").cogroup(crowds.groupBy("chunk")).applyInArrow(ask_strings, sent)
    found = pieces.groupBy("key_range").applyInArrow(lambda rows: _judge_strings(rows, length, block_bytes), reply)
    return chunks.groupBy("chunk").cogroup(crowds.unionByName(found).groupBy("chunk")).applyInArrow(remove, RESULT)
