"""Removal of word passages that an earlier document has already.

Two texts that share ``window`` words in a row also share a shorter run that
begins at an anchor in both, if anchors are the positions whose remainder is in
a difference cover: whatever the distance between the two places, some offset
hits the cover in both. So only runs at anchors are compared first. Where one
recurs, the match is extended to whole windows, and only those are compared
across the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import SliceHashes, joined_words, remaining_texts, slices, word_bounds
from candlewick.llm.chunks import NO_ID, QUESTION, Question, answer, in_chunks, in_other_documents, in_smaller_documents, key_ranges

#: Remainders modulo PERIOD; every difference modulo PERIOD is one between two of them.
PERIOD = 7
COVER = (0, 1, 3)


def spread(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """Whether any mark lies at most ``before`` places earlier or ``after`` places later."""
    sums = np.r_[0, np.cumsum(marks)]
    at = np.arange(len(marks))
    return sums[np.minimum(at + after + 1, len(marks))] > sums[np.maximum(at - before, 0)]


class Words:
    """Word hashes of a chunk, and what they yield."""

    def __init__(self, docs: pa.Table, window: int) -> None:
        self.hashes, self.window, self.short = SliceHashes(), window, window - PERIOD + 1
        words, counts = [np.array([], np.uint64)], [np.array([], np.int64)]
        for texts in slices(docs.column("text")):
            data, starts, ends, n = word_bounds([t.encode() for t in texts])
            words.append(self.hashes.of(data, starts, ends))
            counts.append(n)
        self.words, self.counts = np.concatenate(words), np.concatenate(counts)
        self.docs = np.repeat(docs.column("doc_id").to_numpy(), self.counts)
        first = np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.position = np.arange(len(self.words)) - first
        self.rest = np.repeat(self.counts, self.counts) - self.position  # words from here to the end of the text

    def _question(self, starts: np.ndarray, width: int, ranges: int) -> Question:
        return Question(self.hashes.of_windows(self.words, starts, width), self.docs[starts], ranges)

    def anchors(self, ranges: int) -> tuple[np.ndarray, Question]:
        starts = np.flatnonzero(np.isin(self.position % PERIOD, COVER) & (self.rest >= self.short))
        return starts, self._question(starts, self.short, ranges)

    def candidates(self, answers: pa.Table, ranges: int) -> tuple[np.ndarray, Question]:
        """Windows around anchors that other documents have."""
        starts, question = self.anchors(ranges)
        several = np.zeros(len(question.hashes), bool)
        several[question.entry[question.later]] = True
        shared = np.zeros(len(self.words), bool)
        shared[starts[question.bits(answers) | several[question.entry]]] = True
        windows = np.flatnonzero(spread(shared, 0, PERIOD - 1) & (self.rest >= self.window))
        return windows, self._question(windows, self.window, ranges)


def remove_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", keep_layout: bool = False) -> DataFrame:
    """Texts without the words of any ``window`` consecutive words that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by one space, for every input row; with ``keep_layout`` the
    white space around them stays as it was. Words are separated by
    ASCII white space and compared as they are. Windows are judged on the
    input, so the order of removal does not matter. A null text has no words.
    Rows with equal ids never remove each other's words; rows without an id
    come after all others. Windows are compared by 64-bit hashes.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD}")
    ranges = key_ranges(docs)
    chunks, _ = in_chunks(docs, id_col, text_col)

    def ask_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        return Words(rows, window).anchors(ranges)[1].rows(key[0].as_py())

    def ask_windows(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        return Words(rows, window).candidates(answers.filter(pa.compute.equal(answers.column("turn"), 1)), ranges)[1].rows(key[0].as_py())

    def remove(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        words = Words(rows, window)
        first, second = (answers.filter(pa.compute.equal(answers.column("turn"), turn)) for turn in (1, 2))
        windows, question = words.candidates(first, ranges)
        repeated = np.zeros(len(words.words), bool)
        repeated[windows[question.later | question.bits(second)]] = True
        removed = spread(repeated, window - 1, 0)
        kept, n_removed, text, word = [], [], 0, 0
        for texts in slices(rows.column("text")):
            data, starts, ends, counts = word_bounds([t.encode() for t in texts])
            gone = removed[word:word + len(starts)]
            left = counts - np.diff(np.r_[0, np.cumsum(gone)][np.r_[0, np.cumsum(counts)]])
            if keep_layout:
                rest = remaining_texts(data, starts, gone, counts)
                kept += [t.encode() if n == m else r for t, r, n, m in zip(texts, rest, counts, left)]
            else:
                kept += joined_words(data, starts[~gone], ends[~gone], left)
            n_removed.append(counts - left)
            text, word = text + len(texts), word + len(starts)
        ids = rows.column("doc_id").to_numpy()
        return pa.table({"doc_id": pa.array(ids, mask=ids == NO_ID), "n_words": words.counts.astype(np.int64),
                         "n_removed": np.concatenate(n_removed).astype(np.int64), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    anchors = answer(chunks.groupBy("chunk").applyInArrow(ask_anchors, QUESTION), in_other_documents).withColumn("turn", F.lit(1))
    asked = chunks.groupBy("chunk").cogroup(anchors.groupBy("chunk")).applyInArrow(ask_windows, QUESTION)
    windows = answer(asked, in_smaller_documents).withColumn("turn", F.lit(2))
    return chunks.groupBy("chunk").cogroup(anchors.unionByName(windows).groupBy("chunk")).applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
