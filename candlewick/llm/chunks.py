"""Documents in chunks of bounded size, and packed messages between chunks and key ranges.

Operators that compare all texts with each other work in turns. A chunk holds
some documents; it sends the hashes it wants compared as one packed array for
each range of hashes. A range compares what all chunks sent and answers with
one bit for each hash. What a chunk sends is free of repeats, so a passage that
a third of the corpus shares reaches its range once per chunk, not once per
document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import stable_order

CHUNK_BYTES = 8 << 20

#: Stands for a missing id: such rows come after all others.
NO_ID = np.iinfo(np.int64).max

QUESTION = "key_range int, chunk int, hashes binary, docs binary, counts binary"
QUESTION_ARROW = pa.schema([("key_range", pa.int32()), ("chunk", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary())])
ANSWER = "chunk int, key_range int, bits binary"
ANSWER_ARROW = pa.schema([("chunk", pa.int32()), ("key_range", pa.int32()), ("bits", pa.binary())])


def key_ranges(docs: DataFrame) -> int:
    """Number of ranges of hashes: the session's number of shuffle partitions, which follows the size of the data."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_chunks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``chunk``, ``doc_id`` and ``text`` (null: empty), with about CHUNK_BYTES of text in a chunk; the number of chunks.

    A document's chunk is the 64-bit hash of its id modulo that number.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(key_ranges(docs), -(-size // CHUNK_BYTES))
    key = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text))
    rows = docs.select(F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int").alias("chunk"), F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("doc_id"), text.alias("text"))
    return rows, chunks


class Question:
    """Distinct hashes of a chunk, each with the smallest document that holds it, in an order that the data fix."""

    def __init__(self, hashes: np.ndarray, docs: np.ndarray, ranges: int) -> None:
        order = np.argsort(hashes)
        hashes, docs = hashes[order], docs[order]
        first = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.array([], bool)
        #: For each hash as given: its entry, and whether a smaller document of this chunk holds it too.
        self.entry = np.empty(len(order), np.int64)
        self.later = np.empty(len(order), bool)
        number = np.cumsum(first) - 1
        self.hashes, self.docs = hashes[first], np.minimum.reduceat(docs, np.flatnonzero(first)) if len(docs) else docs
        self.later[order] = docs > self.docs[number]
        self.range = ((self.hashes >> np.uint64(44)) % np.uint64(ranges)).astype(np.int32)
        # By range, document and hash; the hashes ascend already.
        self.order = stable_order(np.unique(self.docs, return_inverse=True)[1])
        self.order = self.order[stable_order(self.range[self.order])]
        self.entry[order] = number

    def rows(self, chunk: int) -> pa.Table:
        """One row per range in use."""
        ranges, hashes, docs = self.range[self.order], self.hashes[self.order], self.docs[self.order]
        cuts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]]) if len(ranges) else np.array([], np.int64)
        rows = []
        for lo, hi in zip(cuts, np.r_[cuts[1:], len(ranges)]):
            runs = np.flatnonzero(np.r_[True, docs[lo + 1:hi] != docs[lo:hi - 1]])
            rows.append({"key_range": int(ranges[lo]), "chunk": chunk, "hashes": hashes[lo:hi].tobytes(), "docs": docs[lo:hi][runs].tobytes(),
                         "counts": np.diff(np.r_[runs, hi - lo]).astype(np.int32).tobytes()})
        return pa.Table.from_pylist(rows, QUESTION_ARROW)

    def bits(self, answers: pa.Table) -> np.ndarray:
        """The answer for each hash as given."""
        sizes = np.bincount(self.range)
        found = np.zeros(len(self.hashes), bool)
        at = np.r_[0, np.cumsum(sizes)]
        for key_range, bits in zip(answers.column("key_range").to_pylist(), answers.column("bits").to_pylist()):
            found[at[key_range]:at[key_range + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=int(sizes[key_range]))
        by_entry = np.empty(len(found), bool)
        by_entry[self.order] = found
        return by_entry[self.entry]

    def values(self, answers: pa.Table, column: str) -> np.ndarray:
        """The 64-bit answer for each entry."""
        by_range = dict(zip(answers.column("key_range").to_pylist(), answers.column(column).to_pylist()))
        found = np.empty(len(self.hashes), np.int64)
        found[self.order] = np.frombuffer(b"".join(by_range[r] for r in sorted(by_range)), np.int64)
        return found


def answer(questions: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One bit for every hash that chunks have sent; ``judge`` gets all hashes of a range with their documents."""
    def reply(rows: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint64) for h in rows.column("hashes").to_pylist()]
        docs = [np.repeat(np.frombuffer(d, np.int64), np.frombuffer(n, np.int32)) for d, n in zip(rows.column("docs").to_pylist(), rows.column("counts").to_pylist())]
        found = np.split(judge(np.concatenate(hashes), np.concatenate(docs)), np.cumsum([len(h) for h in hashes])[:-1])
        return pa.Table.from_arrays([rows.column("chunk"), rows.column("key_range"), pa.array([np.packbits(f).tobytes() for f in found], pa.binary())], schema=ANSWER_ARROW)

    return questions.groupBy("key_range").applyInArrow(reply, ANSWER)


def in_other_documents(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each hash came from more than one chunk, and so from another document too."""
    _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[back] > 1


def in_smaller_documents(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether a smaller document holds each hash."""
    order = np.lexsort((docs, hashes))
    first = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    least = docs[order][first][np.cumsum(first) - 1]
    out = np.empty(len(docs), bool)
    out[order] = least < docs[order]
    return out
