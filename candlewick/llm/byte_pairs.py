"""Byte-level BPE over whole columns of text, and back.

Texts of a batch are handled as one array of code points. A table gives every
code point its class; an automaton over these classes marks where a new piece
starts. Its steps are functions from state to state, and composing them is
associative, so the states of a whole batch come from a blocked prefix scan
over composed steps instead of a loop or a regular expression. Pieces are
looked up by hash in a bounded cache; only new ones go through pair merging.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import SliceHashes, ragged, slices

Ranks = dict[bytes, int]

#: How the vocabularies here split text: contractions, then letters, numbers or signs with one space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Code points with the property White_Space.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

LETTER, NUMBER, SIGN, SPACE = range(4)

# Steps: the classes, white space by what follows it, and apostrophes that may open a contraction of one or two letters.
STEPS = ("letter", "number", "sign", "inner space", "last space", "last blank", "short contraction", "long contraction")
# States: what the current piece is; "blank" is one space that joins what follows, "closed" a piece that can't grow.
STATES = ("closed", "letters", "numbers", "signs", "spaces", "blank", "one more", "two more")


def _step(state: str, step: str) -> tuple[str, bool]:
    """The next state, and whether a piece starts at this character."""
    if step == "letter":
        if state in ("one more", "two more"):
            return ("closed" if state == "one more" else "one more"), False
        return "letters", state not in ("letters", "blank")
    if step == "number":
        return "numbers", state not in ("numbers", "blank")
    if step == "inner space":
        return "spaces", state != "spaces"
    if step == "last space":
        return "closed", True
    if step == "last blank":
        return "blank", True
    joins = state in ("signs", "blank")
    if step == "sign" or joins:
        return "signs", not joins
    return ("one more" if step == "short contraction" else "two more"), True


def _monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Composition table of the functions that steps generate, the function of each step (within a text, then
    at its start), the value of each function at "closed", and where pieces start by (state, step)."""
    to = [tuple(STATES.index(_step(s, x)[0]) for s in STATES) for x in STEPS]
    to += [(f[0],) * len(STATES) for f in to]  # at a text's start, whatever came before is closed
    found = list(dict.fromkeys([tuple(range(len(STATES))), *to]))
    for f in found:
        for g in [*to]:
            if (h := tuple(g[s] for s in f)) not in found:
                found.append(h)
    number = {f: i for i, f in enumerate(found)}
    then = np.array([[number[tuple(g[s] for s in f)] if tuple(g[s] for s in f) in number else 0 for g in found] for f in found], np.uint8)
    opens = np.array([[_step(s, x)[1] for x in STEPS] for s in STATES])
    return then, np.array([number[f] for f in to], np.uint8), np.array([f[0] for f in found], np.uint8), opens


THEN, STEP_FUNCTION, FROM_CLOSED, OPENS = _monoid()


def code_point_classes() -> np.ndarray:
    """Class of every code point by its general category."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    classes[WHITE_SPACE] = SPACE
    return classes


def prefix_functions(steps: np.ndarray, block: int = 64) -> np.ndarray:
    """Composition of all steps up to and including each one."""
    n = len(steps)
    if n <= 1:
        return steps
    rows = np.zeros(-(-n // block) * block, np.uint8)  # function 0 changes nothing
    rows[:n] = steps
    rows = np.ascontiguousarray(rows.reshape(-1, block).T)
    for k in range(1, block):
        rows[k] = THEN[rows[k - 1], rows[k]]
    if rows.shape[1] > 1:
        carried = prefix_functions(rows[-1].copy(), block)[:-1]
        rows[:, 1:] = THEN[carried[None, :], rows[:, 1:]]
    return rows.T.reshape(-1)[:n]


def piece_starts(points: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Indexes at which pieces start in texts laid end to end."""
    n = len(points)
    if not n:
        return np.array([], np.int64)
    kind = classes[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    step = kind.copy()
    last = (kind == SPACE) & ~first[1:] & (np.r_[kind[1:], SPACE] != SPACE)
    step[last] = STEPS.index("last space")
    step[last & (points == 32)] = STEPS.index("last blank")
    at = np.flatnonzero(points == ord("'"))
    after = np.r_[points, 0, 0]
    inside = [~first[np.minimum(at + k, n)] for k in (1, 2)]
    one, two = after[at + 1], after[at + 2]
    step[at[inside[0] & np.isin(one, [ord(c) for c in "stmd"])]] = STEPS.index("short contraction")
    pair = np.zeros(len(at), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    step[at[pair & inside[0] & inside[1]]] = STEPS.index("long contraction")
    after_each = FROM_CLOSED[prefix_functions(STEP_FUNCTION[step + np.uint8(len(STEPS)) * first[:n]])]
    before = np.r_[np.uint8(0), after_each[:-1]]
    before[first[:n]] = 0
    return np.flatnonzero(OPENS[before, step])


def pair_merger(ranks: Ranks) -> tiktoken.Encoding:
    """Merges the pairs of one piece, or splits and merges a whole text; strings of special tokens are ordinary text."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class ColumnEncoder:
    """Encodes many texts at once; remembers at most about ``cache_size`` pieces."""

    def __init__(self, ranks: Ranks, classes: np.ndarray, cache_size: int = 1 << 20) -> None:
        self.merge, self.classes, self.cache_size = pair_merger(ranks).encode_ordinary, classes, cache_size
        self.hashes = SliceHashes()
        self.mask = np.uint64((1 << (2 * cache_size - 1).bit_length()) - 1)
        self._forget()

    def _forget(self) -> None:
        self.slots = np.zeros(int(self.mask) + 1, np.int32)
        self.keys, self.starts, self.lengths = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.full(1, -1, np.int64)
        self.pool = np.zeros(0, np.uint32)
        self.text, self.text_starts, self.text_lengths = np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64)

    def _add(self, keys: np.ndarray, pieces: list[bytes]) -> np.ndarray:
        """Merges pieces and remembers them; their entries."""
        ids = [self.merge(piece.decode("utf-8", "surrogatepass")) for piece in pieces]
        lengths, sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (ids, pieces))
        entries = np.arange(len(self.keys), len(self.keys) + len(keys))
        self.keys = np.r_[self.keys, keys]
        self.starts = np.r_[self.starts, len(self.pool) + np.cumsum(lengths) - lengths]
        self.lengths = np.r_[self.lengths, lengths]
        self.pool = np.r_[self.pool, np.fromiter((i for x in ids for i in x), np.uint32, lengths.sum())]
        self.text_starts = np.r_[self.text_starts, len(self.text) + np.cumsum(sizes) - sizes]
        self.text_lengths = np.r_[self.text_lengths, sizes]
        self.text = np.r_[self.text, np.frombuffer(b"".join(pieces), np.uint8)]
        return entries

    def _known(self, keys: np.ndarray, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Cache entry of each piece of ``data``, which the pieces fill; new pieces are merged and added."""
        if len(self.keys) > self.cache_size:
            self._forget()
        entry = self.slots[keys & self.mask].astype(np.int64)
        cut = lambda places: [data[a:b] for a, b in zip(starts[places].tolist(), ends[places].tolist())]
        new = np.flatnonzero((self.keys[entry] != keys) | (self.lengths[entry] < 0))
        if len(new):
            distinct, where, back = np.unique(keys[new], return_index=True, return_inverse=True)
            added = self._add(distinct, cut(new[where]))
            self.slots[distinct & self.mask] = added
            entry[new] = added[back]
        # Equal hashes are not trusted: a piece with other bytes than its entry gets an entry of its own.
        sizes = ends - starts
        held = self.text[np.minimum(ragged(self.text_starts[entry], sizes), len(self.text) - 1)]
        other = self.text_lengths[entry] != sizes
        other[np.searchsorted(ends, np.flatnonzero(held != np.frombuffer(data, np.uint8)), "right")] = True
        if other.any():
            entry[other] = self._add(keys[other], cut(np.flatnonzero(other)))
        return entry

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        whole = "".join(texts)
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), "<u4")
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        bounds = np.r_[0, np.cumsum(lengths)]
        starts = piece_starts(points, bounds[:-1][lengths > 0], self.classes)
        data = whole.encode("utf-8", "surrogatepass")
        width = 1 + (points >= 0x80).astype(np.uint8) + (points >= 0x800) + (points >= 0x10000)
        offsets = np.r_[0, np.cumsum(width, dtype=np.int64)]
        stops = np.r_[starts[1:], len(points)].astype(np.int64)[:len(starts)]
        keys = self.hashes.of(np.frombuffer(data, np.uint8), offsets[starts], offsets[stops])
        entry = self._known(keys, data, offsets[starts], offsets[stops])
        counts = self.lengths[entry]
        ids = self.pool[ragged(self.starts[entry], counts)]
        ends = np.r_[0, np.cumsum(counts)][np.searchsorted(starts, bounds)]
        return [ids[i:j] for i, j in zip(ends, ends[1:])]


def read_ranks(path: str) -> Ranks:
    """Vocabulary of a rank file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text.

    Returns ``doc_id``, ``n_tokens`` and two binary columns of little-endian
    unsigned 32-bit integers: ``ids``, and ``offsets``, where each token starts
    in the text's UTF-8 bytes. One row per input row; a null or empty text has
    no tokens. The vocabulary must hold all 256 single bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, code_point_classes()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ColumnEncoder(*shared.value)
        width = np.zeros(max(ranks_ := shared.value[0].values()) + 1, np.uint32)
        width[np.fromiter(ranks_, np.int64)] = np.fromiter(map(len, shared.value[0]), np.int64)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                ids = encoder.encode(texts)
                starts = [np.cumsum(width[x], dtype=np.uint32) - width[x] for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array([len(x) for x in ids], pa.int64()),
                     pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array([x.astype("<u4").tobytes() for x in starts], pa.binary())],
                    names=["doc_id", "n_tokens", "ids", "offsets"])
                at += len(texts)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, "doc_id long, n_tokens long, ids binary, offsets binary")


def decode_ids(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for, placed by its ``offsets``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                decoded = []
                for ids, offsets in zip(rows.column("ids"), rows.column("offsets")):
                    ids, offsets = np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(offsets.as_py(), "<u4")
                    parts = [tokens[i] for i in ids.tolist()]
                    decoded.append(text := b"".join(parts))
                    if len(ids) and offsets[-1] + len(parts[-1]) != len(text):
                        raise ValueError("offsets do not belong to these ids")
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(decoded, pa.binary())], names=[*rows.schema.names, "decoded"])

    return encoded.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, offsets binary, decoded binary")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
