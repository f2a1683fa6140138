"""Nearest vectors by cosine, with randomly rotated one-bit codes.

Every vector is scaled to length one, rotated by a random orthogonal matrix and kept as
one bit per dimension plus one correction scalar, the inner product of the vector and
its code.  The code of a vector and a query give an unbiased estimate of their cosine
and a bound on its error.  Only vectors whose upper bound reaches the k-th best lower
bound are compared exactly, in double precision.

Queries are handled in blocks of a fixed size: a block is sent to all tasks, and each
task compares it with its own share of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to the tasks in one go.
QUERY_BLOCK = 4096
#: Vectors that a task holds as one array.
ROW_BLOCK = 4096
#: How many standard deviations the error bound spans.
CONFIDENCE = 4.0
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


def rotation(dim: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of rotated unit vectors, and each one's inner product with its code."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])


def estimate(codes: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (query x vector) of coded vectors and rotated unit queries, and the
    bound on each vector's error.

    A byte of code picks one of 256 sums of eight query components, so a vector costs
    one look-up per byte and query."""
    dim = queries.shape[1]
    wide = np.zeros((len(queries), codes.shape[1] * 8), np.float32)
    wide[:, :dim] = queries
    total = np.zeros((len(codes), len(queries)), np.float32)
    for byte in range(codes.shape[1]):
        sums = _BITS @ wide[:, byte * 8 : byte * 8 + 8].T
        total += sums[codes[:, byte]]
    fit = np.maximum(fit, 1e-6)
    bound = CONFIDENCE * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(dim - 1, 1))
    return total.T / np.sqrt(dim) / fit, bound


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null or zero and has no null or non-finite component."""
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return vectors.filter(F.forall(v, finite) & F.exists(v, lambda x: x != 0))


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``: ``query_id``, ``rank`` from 1,
    the row's key as ``vec_id`` and its cosine as ``score``; ties go to the smaller key.

    A row is no neighbour of a query with the same key.  Vectors of another length than
    the query, unusable ones (see ``usable``) and rows without key take no part."""
    spark = vectors.sparkSession
    rows = usable(vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v")), "v").filter("id is not null")
    asked = usable(queries.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v")), "v").filter("id is not null").distinct()
    found, held = [], []

    def ask(part: list) -> None:
        for dim in sorted({len(r.v) for r in part}):
            same = [r for r in part if len(r.v) == dim]
            sent = spark.sparkContext.broadcast((np.array([r.id for r in same]), _unit(np.array([r.v for r in same]))))
            found.append(rows.filter(F.size("v") == dim).mapInArrow(lambda batches, sent=sent: _compare(batches, *sent.value, k), "query_id long, vec_id long, score double"))

    for row in asked.toLocalIterator():
        held.append(row)
        if len(held) == block:
            ask(held)
            held = []
    if held:
        ask(held)
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionAll(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _unit(v: np.ndarray) -> np.ndarray:
    v = v / np.abs(v).max(axis=1, keepdims=True)  # keeps very large and very small ones in range
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _compare(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` rows of one task for each query."""
    dim = queries.shape[1]
    turn = rotation(dim)
    turned = queries.astype(np.float32) @ turn
    best_score = np.full((len(queries), k), -np.inf)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    for batch in batches:
        for start in range(0, batch.num_rows, ROW_BLOCK):
            part = batch.slice(start, ROW_BLOCK)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            unit = _unit(part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim))
            codes, fit = encode(unit.astype(np.float32) @ turn)
            for low in range(0, len(queries), 256):
                rows = slice(low, low + 256)
                close, bound = estimate(codes, fit, turned[rows])
                close[query_ids[rows, None] == ids[None, :]] = -np.inf
                floor = best_score[rows, -1]
                if len(ids) > k:
                    floor = np.maximum(floor, np.partition(close - bound, len(ids) - k, axis=1)[:, len(ids) - k])
                q, v = np.nonzero((close + bound >= floor[:, None]) & (close > -np.inf))
                exact = np.einsum("ij,ij->i", queries[low + q], unit[v])
                # New candidates join the best so far; each query keeps its first k.
                all_q = np.concatenate([np.repeat(np.arange(len(floor)), k), q])
                all_s = np.concatenate([best_score[rows].ravel(), exact])
                all_i = np.concatenate([best_id[rows].ravel(), ids[v]])
                order = np.lexsort((all_i, -all_s, all_q))
                first = np.searchsorted(all_q[order], np.arange(len(floor)))
                keep = order[first[:, None] + np.arange(k)]
                best_score[rows], best_id[rows] = all_s[keep], all_i[keep]
    q, place = np.nonzero(best_score > -np.inf)
    yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(best_id[q, place]), pa.array(best_score[q, place])], ["query_id", "vec_id", "score"])
