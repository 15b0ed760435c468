"""Packing documents into sequences of a fixed number of tokens.

The plan is made on lengths alone: how many pieces of each length there are is
a table of at most ``capacity`` rows, however large the corpus. A sequence is
filled greedily, largest piece first; then its smallest piece is replaced by
the two unpacked pieces that fill the gap more tightly, if there are such
(best-two-fit). The resulting pattern is used as often as the counts allow, so
the plan stays short. Pieces then find their place by their number among the
pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.byte_pairs import Ranks, pair_merger
from candlewick.sources.storage import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def piece_bounds(n: int, capacity: int) -> list[tuple[int, int]]:
    """Cuts of ``n`` tokens into pieces of ``capacity``, of which the first may be shorter."""
    first = n % capacity or min(n, capacity)
    return [(0, first)] + [(a, a + capacity) for a in range(first, n, capacity)]


def pattern(counts: list[int], capacity: int) -> Counter:
    """Lengths that fill one sequence by best-two-fit, from the counts of unpacked pieces by length."""
    left = {n: c for n, c in enumerate(counts) if c}
    lengths = sum(1 << n for n in left)  # bit n: a piece of length n is left
    used: Counter = Counter()

    def take(n: int) -> None:
        nonlocal lengths
        used[n] += 1
        if used[n] == left[n]:
            lengths ^= 1 << n

    gap = capacity
    while fits := lengths & ((1 << (gap + 1)) - 1):
        take(n := fits.bit_length() - 1)
        gap -= n
    if gap and len(used) + max(used.values()) > 2:
        smallest = min(used)
        for total in range(smallest + gap, smallest, -1):
            for a in range(total // 2, 0, -1):
                b = total - a
                if lengths >> a & 1 and lengths >> b & 1 and (a != b or left[a] - used[a] > 1):
                    used[smallest] -= 1
                    used[a] += 1
                    used[b] += 1
                    return +used
    return used


def plan(counts: list[int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns and how many sequences use each, until every counted piece is packed."""
    counts, out = list(counts), []
    while any(counts):
        lengths = pattern(counts, capacity)
        times = min(counts[n] // k for n, k in lengths.items())
        for n, k in lengths.items():
            counts[n] -= k * times
        out.append((dict(lengths), times))
    return out


def places(patterns: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (number of the first piece, first sequence, offset), ordered by number."""
    rows: dict[int, list] = {}
    given: Counter = Counter()
    sequence = 0
    for lengths, times in patterns:
        offset = 0
        for n, k in lengths.items():
            for _ in range(k):
                rows.setdefault(n, []).append((given[n], sequence, offset))
                given[n] += times
                offset += n
        sequence += times
    return {n: np.array(r, np.int64) for n, r in rows.items()}


def pieces(docs: DataFrame, ranks: Ranks, end_id: int, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's tokens, closed by ``end_id``, as pieces of at most ``capacity`` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = pair_merger(shared.value).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(piece_bounds(len(ids), capacity))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), PIECES_ARROW)], schema=PIECES_ARROW) if rows else pa.RecordBatch.from_pylist([], PIECES_ARROW)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, ranks: Ranks, end_id: int = 2, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of all documents in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Only
    documents longer than a sequence are cut. A null text is empty and takes
    one token, the closing one; rows without an id or with repeated ids are
    packed like any other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    # Written out, so that a piece keeps its partition and its place there in both passes.
    cut = cut_lineage(pieces(docs, ranks, end_id, capacity, id_col, text_col)).withColumn("part", F.spark_partition_id())
    tally = cut_lineage(cut.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    counts = [0] * (capacity + 1)
    for row in tally.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    slots = spark.sparkContext.broadcast(places(plan(counts, capacity)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = tally.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part", "length").orderBy("doc_id", "piece"))
    numbered = cut.join(firsts, ["part", "length"]).withColumn("number", F.col("before") + within - 1)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(length), 2), np.int64)
        for n, rows in length.groupby(length.to_numpy()).indices.items():
            table, wanted = slots.value[n], number.to_numpy()[rows]
            at = np.searchsorted(table[:, 0], wanted, side="right") - 1
            found[rows, 0] = table[at, 1] + wanted - table[at, 0]
            found[rows, 1] = table[at, 2]
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    return numbered.withColumn("place", place("length", "number")).select(*PIECES_ARROW.names, "place.sequence_id", "place.offset")
