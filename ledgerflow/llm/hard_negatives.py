"""Hard negatives: for an anchor and each of its positives, the rows of another label that score
high, but clearly below the positive.

Scores are inner products, and the best rows are found in lists that anchors share.  Anchors
are put in clusters by direction.  For a cluster, the angle between its centre and a row, less
the angle to the member furthest from the centre, bounds the row's score with every member;
the rows are sorted by that bound once.  Each member walks down the list until the bound shows
that no later row can enter its result, so results are exact.

The rows are dealt to shards of about ``SHARD_ROWS``, each with lists of its own.  Anchors go
to every shard and their results are merged, so neither a common vector nor a common label
puts more rows in one task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 18
#: Anchors that a task holds at a time.
ANCHOR_BLOCK = 8192
#: Clusters of anchors, and the anchors at most that their centres are fitted to.
CLUSTERS, FIT_ANCHORS = 32, 8192
#: Rows of a list that are scored in one step; steps double as the walk goes on.
FIRST_STEP = 256
STEP_SCORES = 1 << 22
#: Angles and norms are rounded; bounds are widened by this much.
SLACK = 1e-6
#: Arrays with one entry per window of an anchor: the least and greatest score, the window's
#: number, and the key and score of the row it belongs to, which its results carry.
WINDOW = ["low", "high", "window", "tag", "tag_score"]
_NO_ROW = np.iinfo(np.int64).max


def centres(vectors: np.ndarray, clusters: int = CLUSTERS, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Unit vectors that the given vectors point to, by k-means on their directions."""
    unit = _unit(vectors.astype(float))
    found = unit[np.random.default_rng(seed).permutation(len(unit))[:clusters]]
    for _ in range(rounds):
        nearest = (unit @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, unit)
        found = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _unit(sums), found)
    return found


def _unit(v: np.ndarray) -> np.ndarray:
    return v / np.maximum(np.sqrt((v * v).sum(axis=1, keepdims=True)), 1e-300)


def _products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Integer inner products; ``exact`` says that floating point holds them without rounding."""
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if exact else a @ b.T


class Shard:
    """The rows of one shard: ids, labels and integer vectors of one length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))

    def shared_list(self, centre: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows in falling order of their greatest score with a unit vector within ``radius`` of
        ``centre``, and these bounds."""
        cosine = (self.vectors @ centre) / np.maximum(self.norms, 1e-300)
        apart = np.maximum(np.arccos(np.clip(cosine, -1, 1)) - radius - SLACK, 0)
        bounds = self.norms * (np.cos(apart) + SLACK)
        order = np.argsort(-bounds, kind="stable")
        return order, bounds[order]

    def walk(self, centre: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``k`` rows of each member and window, as scores and ids (member x window x k).

        A row counts for a window if its score lies from ``low`` to ``high`` and its label equals
        the member's, or differs from it unless ``same``.  Higher scores come first, then
        smaller ids."""
        norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        cosine = (vectors @ centre) / np.maximum(norms, 1e-300)
        order, bounds = self.shared_list(centre, float(np.arccos(np.clip(cosine.min(), -1, 1))))
        exact = norms.max() * self.norms.max() < 2**52
        scores = np.full((*low.shape, k), np.iinfo(np.int64).min)
        found = np.full((*low.shape, k), _NO_ROW)
        walking, at, step = np.arange(len(ids)), 0, FIRST_STEP
        while at < len(order):
            # Nothing further down scores above the bound: members for whom that settles
            # every window stop here.
            least = np.maximum(scores[walking, :, -1], low[walking])
            over = (least > (norms[walking] * bounds[at] + 1)[:, None]) | (low[walking] > high[walking])
            walking = walking[~over.all(axis=1)]
            if not len(walking):
                break
            rows = order[at : at + step]
            score = _products(vectors[walking], self.vectors[rows], exact)
            fits = (labels[walking, None] == self.labels[rows]) == same
            fits &= ids[walking, None] != self.ids[rows]
            for w in range(low.shape[1]):
                least = np.maximum(scores[walking, w, -1], low[walking, w])[:, None]
                m, r = np.nonzero(fits & (score >= least) & (score <= high[walking, w, None]))
                if len(m):
                    _merge(scores[:, w], found[:, w], walking, m, score[m, r], self.ids[rows[r]])
            at, step = at + step, min(step * 2, max(FIRST_STEP, STEP_SCORES // len(walking)))
        return scores, found


def _merge(scores: np.ndarray, found: np.ndarray, members: np.ndarray, m: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray) -> None:
    """Let new rows into the members' first ``k``; ``m`` counts within ``members``."""
    k = scores.shape[1]
    touched, m = np.unique(m, return_inverse=True)
    members = members[touched]
    owner = np.concatenate([np.repeat(np.arange(len(members)), k), m])
    all_scores = np.concatenate([scores[members].ravel(), new_scores])
    all_ids = np.concatenate([found[members].ravel(), new_ids])
    order = np.lexsort((all_ids, ~all_scores, owner))
    keep = order[np.searchsorted(owner[order], np.arange(len(members)))[:, None] + np.arange(k)]
    scores[members], found[members] = all_scores[keep], all_ids[keep]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slices of rows with equal shard, vector length and kind, which the rows are sorted by."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "length", "anchor")], axis=1)
        edges = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]])
        for a, b in zip(edges[:-1], edges[1:]):
            if b > a:
                yield tuple(int(x) for x in keys[a]), batch.slice(a, b - a)


def _matrix(parts: list[pa.RecordBatch], column: str) -> np.ndarray:
    lists = [p.column(column) for p in parts]
    return np.concatenate([x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) for x in lists])


def _numbers(parts: list[pa.RecordBatch], column: str) -> np.ndarray:
    return np.concatenate([p.column(column).to_numpy(zero_copy_only=False) for p in parts])


def _search(batches: Iterator[pa.RecordBatch], middles: dict[int, np.ndarray], same: bool, k: int) -> Iterator[pa.RecordBatch]:
    """The first ``k`` rows of each shard for every anchor and window."""
    rows, anchors, held, shard, now = [], [], 0, None, None

    def answer() -> Iterator[pa.RecordBatch]:
        ids, vectors = _numbers(anchors, "id"), _matrix(anchors, "vector")
        labels = _numbers(anchors, "label")
        low, high, *carried = (_matrix(anchors, c) for c in WINDOW)
        # Any centre gives valid bounds, so a length that the sample missed makes do with one.
        middle = middles.get(vectors.shape[1], np.eye(1, vectors.shape[1]))
        cluster = (_unit(vectors.astype(float)) @ middle.T).argmax(axis=1)
        for c in np.unique(cluster):
            m = np.flatnonzero(cluster == c)
            scores, found = shard.walk(middle[c], ids[m], labels[m], vectors[m], low[m], high[m], same, k)
            a, w, place = np.nonzero(found != _NO_ROW)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[m[a]], *(c[m[a], w] for c in carried), found[a, w, place], scores[a, w, place])], ["anchor", *WINDOW[2:], "id", "score"])

    for key, part in _runs(batches):
        if key[:2] != now:
            if anchors:
                yield from answer()
            rows, anchors, held, shard, now = [], [], 0, None, key[:2]
        if not key[2]:
            rows.append(part)
            continue
        if not rows:
            continue
        if shard is None:
            shard = Shard(_numbers(rows, "id"), _numbers(rows, "label"), _matrix(rows, "vector"))
        anchors.append(part)
        held += part.num_rows
        if held >= ANCHOR_BLOCK:
            yield from answer()
            anchors, held = [], 0
    if anchors:
        yield from answer()


def _first(rows: DataFrame, anchors: DataFrame, shards: int, middles: dict[int, np.ndarray], same: bool, k: int) -> DataFrame:
    """The first ``k`` of ``rows`` for every anchor and window: ``anchor``, what the window
    carries, ``rank``, ``id`` and ``score``."""
    none = [F.lit(None).cast("array<bigint>").alias(c) for c in WINDOW]
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("anchor"), "id", "label", "vector", *none)
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("anchor"), "id", "label", "vector", *WINDOW)
    both = dealt.unionAll(asked).withColumn("length", F.size("vector"))
    laid_out = both.repartition(shards, "shard").sortWithinPartitions("shard", "length", "anchor")
    found = laid_out.mapInArrow(lambda batches: _search(batches, middles, same, k), "anchor bigint, window bigint, tag bigint, tag_score bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
    scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each row of ``anchors`` and each of its first ``positives`` rows of the same label, the first
    ``negatives`` rows of another label whose score is ``least_percent`` to ``most_percent`` percent of
    the positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    The score is the inner product of the vectors with each component ``x`` as the whole number
    ``floor(scale * x)``; it must fit 64 bits.  Higher scores come first, then smaller keys, and
    a row is never listed for an anchor with its own key.  Rows with a null key, label or vector
    or a null or non-finite component take no part; vectors of different lengths are not
    compared.  Repeated rows of ``vectors`` count one by one; of anchors with the same key the
    least counts.  A positive with a score below 0 has no negatives."""

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall(F.col(vector), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
        known = table.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & finite & (F.size(vector) > 0))
        return known.select(F.col(key).cast("bigint").alias("id"), F.xxhash64(F.col(label).cast("string")).alias("label"), whole.alias("vector"))

    spark = vectors.sparkSession
    rows = usable(vectors)
    asked = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    shards = max(math.ceil(rows.count() / SHARD_ROWS), spark.sparkContext.defaultParallelism)
    sample = asked.select("vector").orderBy(F.xxhash64("id"), "id").limit(FIT_ANCHORS).collect()
    by_length: dict[int, list] = {}
    for r in sample:
        by_length.setdefault(len(r.vector), []).append(r.vector)
    middles = {length: centres(np.array(found)) for length, found in by_length.items()}

    one = lambda x, name: F.array(F.lit(x).cast("bigint")).alias(name)
    any_score = asked.select("*", one(-(1 << 62), "low"), one(1 << 62, "high"), *[one(0, c) for c in WINDOW[2:]])
    best = _first(rows, any_score, shards, middles, True, positives).filter("score >= 0")

    # One window per positive; anchors with fewer get empty ones, so that arrays have one length.
    low, high = F.expr(f"({least_percent} * score + 99) div 100"), F.expr(f"{most_percent} * score div 100")
    entry = F.struct(F.col("rank").cast("bigint").alias("window"), low.alias("low"), high.alias("high"), F.col("id").alias("tag"), F.col("score").alias("tag_score"))
    windows = best.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(entry)).alias("w"))
    empty = {"low": 1, "high": 0}
    padded = [F.concat(F.col(f"w.{c}"), F.array_repeat(F.lit(empty.get(c, 0)).cast("bigint"), F.lit(positives) - F.size("w"))).alias(c) for c in WINDOW]
    found = _first(rows, asked.join(windows, "id").select("id", "label", "vector", *padded), shards, middles, False, negatives)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("tag_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
