"""Nearest vectors by inner product through randomly rotated one-bit codes.

All vectors are turned by one random rotation, after which the signs of the
coordinates say much about direction: with one correction factor for each
vector, the signs give an unbiased estimate of an inner product and a bound on
its error. Only vectors whose upper bound reaches the k-th best lower bound are
scored exactly. The stated queries meet all vectors in blocks of fixed size, so
a task holds one block of each, whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, and queries that meet it at once.
BLOCK = 16_384
QUERIES = 4_096

#: Width of the error bound in standard errors of the estimate.
ERRORS = 4.0


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix; the same for everyone who asks for the same size."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of vectors: packed signs, length, and how well the signs fit.

    Lengths are relative to the largest component of all the vectors, and those
    of queries to their own, so that estimates of very large or small ones
    neither overflow nor vanish. The order for one query stays as it is.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        largest = np.abs(vectors).max(axis=1)
        turned = (vectors / largest[:, None]) @ rotation(vectors.shape[1])
        length = np.linalg.norm(turned, axis=1)
        self.size = vectors.shape[1]
        self.bits = np.packbits(turned > 0, axis=1)
        self.length = length * (largest / largest.max())
        self.fit = np.abs(turned).sum(1) / (length * np.sqrt(self.size))  # cosine between a vector and its signs

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products (query, vector) and how far they may be off, each query with a scale of its own."""
        queries = queries / np.abs(queries).max(axis=1)[:, None]
        turned = queries @ rotation(self.size)
        signs = np.unpackbits(self.bits, axis=1, count=self.size).astype(np.float32) * 2 - 1
        scale = (self.length / (self.fit * np.sqrt(self.size))).astype(np.float32)
        error = self.length * np.sqrt(np.maximum(0, 1 - self.fit ** 2)) / (self.fit * np.sqrt(max(1, self.size - 1)))
        estimate = (turned.astype(np.float32) @ signs.T) * scale
        return estimate, ERRORS * np.linalg.norm(queries, axis=1).astype(np.float32)[:, None] * error.astype(np.float32)


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[list, list, list]:
    codes, out = Codes(vectors), ([], [], [])
    order = np.argsort(ids, kind="stable")
    for at in range(0, len(queries), 128):
        some = queries[at:at + 128]
        estimate, error = codes.estimate(some)
        estimate[query_ids[at:at + 128, None] == ids] = -np.inf
        low = estimate - error
        enough = np.partition(low, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        for i, near in enumerate((estimate + error >= enough[:, None]) & np.isfinite(estimate)):
            rows = order[near[order]]
            score = (vectors[rows] * some[i]).sum(1)
            best = np.argsort(-score, kind="stable")[:k]
            out[0].extend([query_ids[at + i]] * len(best))
            out[1].extend(ids[rows[best]])
            out[2].extend(score[best])
    return out


def nearest_vectors(vectors: DataFrame, is_query: Column | str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` selects, its own row left out.

    Returns ``query_id``, ``rank`` (from 1), the id of the vector and ``score``,
    computed in double precision; equal scores go to the smaller id. Rows whose
    id or vector is null, and vectors that are zero or hold null or non-finite
    components, take no part; vectors only meet vectors of their own size.
    """
    value = F.col(vector_col).cast("array<double>")
    usable = (F.col(id_col).isNotNull() & F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
              & F.exists(value, lambda x: x != 0))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), value.alias("vector"), F.size(value).alias("size"), F.expr(is_query).alias("query") if isinstance(is_query, str) else is_query.alias("query"))
    n, m = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    blocks, groups = max(1, -(-n // BLOCK)), max(1, -(-m // QUERIES))
    split = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    sides = (rows.select("id", "vector", "size", split(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("queries"), F.lit(False).alias("query"))
             .union(rows.where("query").select("id", "vector", "size", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), split(groups), F.lit(True))))

    def search(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        flat = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        ids, query = table.column("id").to_numpy(), table.column("query").to_numpy()
        found = _search(flat[query], ids[query], flat[~query], ids[~query], k) if query.any() and not query.all() else ([], [], [])
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec", "score"), found, (pa.int64(), pa.int64(), pa.float64()))})

    found = sides.groupBy("size", "block", "queries").applyInArrow(search, "query_id long, vec long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("vec").alias(id_col), "score")
