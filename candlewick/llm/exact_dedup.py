"""Exact duplicates of texts through counting quotient filters.

Every partition summarises the fingerprints of its texts in a counting
quotient filter: a fingerprint splits into a quotient, which is only a
position, and a remainder, which is stored in order with a count. Filters
merge without loss by merging their sorted remainders, one range of quotients
per group, so a text that fills a third of the table arrives as one counted
entry per partition. Only texts whose fingerprint counts above one are then
compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.sources.storage import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A fingerprint has 64 bits: the range of quotients it belongs to, its quotient in that range, and its remainder.
RANGE_BITS = 8
QUOTIENT_BITS = 8
REMAINDER_BITS = 64 - RANGE_BITS - QUOTIENT_BITS

FILTER_SCHEMA = "quotients int, runs binary, remainders binary, counts binary"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null is the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def filter_rows(fingerprints: np.ndarray, counts: np.ndarray) -> dict[str, list]:
    """Quotient filter of sorted distinct fingerprints, one row per range of quotients in use."""
    slot = (fingerprints >> np.uint64(REMAINDER_BITS)).astype(np.int64)
    remainder = fingerprints & np.uint64((1 << REMAINDER_BITS) - 1)
    ranges = slot >> QUOTIENT_BITS
    starts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]]) if len(ranges) else np.array([], np.int64)
    rows: dict[str, list] = {"quotients": [], "runs": [], "remainders": [], "counts": []}
    for lo, hi in zip(starts, np.r_[starts[1:], len(ranges)]):
        quotient = slot[lo:hi] & ((1 << QUOTIENT_BITS) - 1)
        rows["quotients"].append(int(ranges[lo]))
        rows["runs"].append(np.bincount(quotient, minlength=1 << QUOTIENT_BITS).astype(np.uint32).tobytes())
        rows["remainders"].append(remainder[lo:hi].tobytes())
        rows["counts"].append(counts[lo:hi].astype(np.int64).tobytes())
    return rows


def filter_entries(rows: dict[str, list]) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that filter rows hold, in the order of the rows."""
    fingerprints, counts = [np.array([], np.uint64)], [np.array([], np.int64)]
    for quotients, runs, remainders, n in zip(rows["quotients"], rows["runs"], rows["remainders"], rows["counts"]):
        quotient = np.repeat(np.arange(1 << QUOTIENT_BITS, dtype=np.uint64), np.frombuffer(runs, np.uint32))
        slot = (np.uint64(quotients) << np.uint64(QUOTIENT_BITS)) | quotient
        fingerprints.append((slot << np.uint64(REMAINDER_BITS)) | np.frombuffer(remainders, np.uint64))
        counts.append(np.frombuffer(n, np.int64))
    return np.concatenate(fingerprints), np.concatenate(counts)


def merged(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order with their summed counts; sorted runs are merged, not sorted anew."""
    if not len(fingerprints):
        return fingerprints, counts
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    starts = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]])
    return fingerprints[starts], np.add.reduceat(counts[order], starts)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = (np.array([], np.uint64), np.array([], np.int64))
    for batch in batches:
        new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        held = merged(np.r_[held[0], new], np.r_[held[1], np.ones(len(new), np.int64)])
    yield pa.RecordBatch.from_pydict(filter_rows(*held), schema=pa.schema(
        [("quotients", pa.int32()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())]))


def _repeated(filters: pa.Table) -> pa.Table:
    fingerprints, counts = merged(*filter_entries(filters.to_pydict()))
    return pa.table({"fingerprint": pa.array(fingerprints[counts > 1].view(np.int64))})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values that occur more than once in a column of 64-bit fingerprints."""
    filters = fingerprints.mapInArrow(_build, FILTER_SCHEMA)
    return filters.groupBy("quotients").applyInArrow(_repeated, "fingerprint long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Copies of every text, compared without regard to the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the normalised
    text. A null text equals the empty text. Rows that repeat the kept id are
    kept together; a row without an id is kept only when no equal text has one.
    An empty table gives an empty result, and other columns are not read.
    """
    text = normalised(F.col(text_col))
    keyed = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("text_sha256")))
    repeated = repeated_fingerprints(keyed.select("fingerprint"))
    suspects = (docs.select(F.col(id_col).alias("doc_id"), text.alias("bytes"), F.xxhash64(text).alias("fingerprint"))
                .join(repeated.hint("shuffle_hash"), "fingerprint", "left_semi"))
    # Grouping by the text itself compares bytes; each task first reduces its copies to one row.
    groups = (suspects.groupBy("bytes").agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
              .where("group_size > 1").select(F.sha2("bytes", 256).alias("text_sha256"), "group_size", "keep_id"))
    found = keyed.join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, keep.isNull()).alias("kept"), "text_sha256")
