"""Similarity join of documents by the Jaccard similarity of their word 5-grams.

Candidates come from a chosen-path search.  In each run every document samples about
``1 / SIMILARITY`` of its shingles by a hash shared by all, so similar documents sample
the same one with a probability of at least 63 %; the documents that sampled a shingle
form a bucket.  Very large buckets are split further on shared min-hash values; the rest are
compared by their min-hash sketches, and each document gets one link to its group.  ``RUNS`` runs leave no more than one similar pair in
about ``1 / MISS`` apart.

The candidates' connected groups are then compared exactly, each shingle set once.  Equal
sets are one class from the start, and groups too large for one task are compared block by
block.  Tasks return counts and the links that hold a group together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm import byte_hash
from ledgerflow.llm.arrow_text import byte_column
from ledgerflow.llm.contamination import _WORD_BYTES
from ledgerflow.llm.graph import components
from ledgerflow.llm.names import spare_name
from ledgerflow.session import work_root

WORDS = 5
SIMILARITY = 0.8
RUNS = 14
MISS = 1e-6
SKETCH = 128
#: Sketches of a similar pair agree in fewer places than this once in 30,000 times.
SKETCH_AGREES = SKETCH * (SIMILARITY - 4 * np.sqrt(SIMILARITY * (1 - SIMILARITY) / SKETCH))
#: Documents whose sketches, and whose whole shingle sets, are compared with each other in one go.
SKETCH_BLOCK = 8192
SET_BLOCK = 400
#: Text ids, 32 characters each, that are sent to all tasks; more of them are joined by a shuffle.
BROADCAST_IDS = 500_000
#: Similar pairs of a bucket that are held before they are joined to groups.
PAIRS_HELD = 1 << 20
_CODES = np.frombuffer(_WORD_BYTES, np.uint8)
_rng = np.random.default_rng(23)
_RUN_FACTORS = _rng.integers(1, 1 << 63, RUNS, np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH_FACTORS = (_rng.integers(1, 1 << 31, SKETCH, np.uint32) * np.uint32(2) + np.uint32(1)).astype(np.uint32)


def shingles(text: np.ndarray, words: int = WORDS) -> np.ndarray:
    """Distinct hashes of the text's word n-grams; a shorter text is one n-gram."""
    codes = _CODES[text]
    inside = np.concatenate([[False], codes != 32, [False]]).view(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    if not len(edges):
        return np.zeros(0, np.uint64)
    hashes = byte_hash.substrings(byte_hash.prefix_sums(codes), edges[::2], edges[1::2])
    n = min(words, len(hashes))
    gram = hashes[: len(hashes) - n + 1]
    for k in range(1, n):
        gram = gram * np.uint64(byte_hash.BASE) + hashes[k : len(hashes) - n + 1 + k]
    return np.unique(byte_hash.mix(gram))


def sketch(grams: np.ndarray) -> np.ndarray:
    """The lowest byte of the smallest hash, for each of ``SKETCH`` hash functions."""
    low = np.full(SKETCH, 0xFFFFFFFF, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        hashed = short[at : at + 2048, None] * _SKETCH_FACTORS
        np.minimum(low, (hashed ^ (hashed >> np.uint32(15))).min(axis=0), out=low)
    return (low * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def sampled(grams: np.ndarray) -> np.ndarray:
    """The shingles sampled in all runs, as one hash for each run and shingle."""
    out = []
    limit = np.uint64(min((1 << 64) - 1, int((1 << 64) / (SIMILARITY * max(len(grams), 1)))))
    for factor in _RUN_FACTORS:
        hashed = byte_hash.mix(grams * factor)
        out.append(hashed[hashed <= limit])
    return np.concatenate(out)


_DESCRIBED = pa.struct([("same", pa.binary()), ("sketch", pa.binary()), ("paths", pa.list_(pa.int64()))])


def describe(text: Column) -> Column:
    """``same`` (equal for equal shingle sets; null without words), ``sketch`` and ``paths``."""

    @arrow_udf("struct<same: binary, sketch: binary, paths: array<bigint>>")
    def run(column: pa.Array) -> pa.Array:
        data, at = byte_column(column)
        rows = []
        for a, b in zip(at[:-1], at[1:]):
            grams = shingles(data[a:b])
            if not len(grams):
                rows.append(None)
                continue
            both = np.array([grams.sum(dtype=np.uint64), byte_hash.mix(grams ^ np.uint64(0x5555)).sum(dtype=np.uint64)], np.uint64)
            rows.append({"same": both.tobytes(), "sketch": sketch(grams).tobytes(), "paths": sampled(grams).view(np.int64)})
        return pa.array(rows, _DESCRIBED)

    return run(text)


def groups_in_order(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[pa.RecordBatch]:
    """Re-cut batches of rows sorted by a column, so that rows with equal keys stay together."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        keys = batch.column(key)
        last = keys[-1]
        cut = int(pa.compute.index(keys, last).as_py())
        if cut:
            yield batch.slice(0, cut)
        rest = batch.slice(cut)
    if rest is not None:
        yield rest


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the links ``a``-``b`` connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _joined(root: np.ndarray, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Groups after more links between rows; ``root`` holds the groups so far."""
    if not left:
        return root
    return _spanning(len(root), np.concatenate([np.arange(len(root)), *left]), np.concatenate([root, *right]))


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the rows (bucket, same, sketch) of each bucket whose sketches agree."""
    for batch in groups_in_order(batches):
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        sketches = byte_column(batch.column(2))[0].reshape(-1, SKETCH)
        root, left, right, held = np.arange(len(keys)), [], [], 0
        at, shift = np.arange(len(keys)), 1
        while len(at):
            at = at[at < len(keys) - shift]
            at = at[keys[at] == keys[at + shift]]
            for part in np.array_split(at, max(1, len(at) // 20000)):
                agree = (sketches[part] == sketches[part + shift]).sum(axis=1)
                part = part[agree >= SKETCH_AGREES]
                left.append(part)
                right.append(part + shift)
                held += len(part)
            if held > PAIRS_HELD:
                root, left, right, held = _joined(root, left, right), [], [], 0
            shift += 1
        root = _joined(root, left, right)
        moved = np.flatnonzero(root != np.arange(len(keys)))
        same = batch.column(1)
        yield pa.RecordBatch.from_arrays([same.take(pa.array(moved)), same.take(pa.array(root[moved]))], ["a", "b"])


def _candidates(classes: DataFrame) -> DataFrame:
    """Links (a, b) between classes that the chosen-path search finds alike."""
    paths = classes.select("same", F.explode("paths").alias("path")).distinct()
    met = paths.join(paths.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1"), "path")
    # A crowded bucket is split on two shared min-hash values, four times over; similar
    # documents stay together in at least one of the four with 98 %.
    at = lambda t, k: (F.pmod(F.xxhash64("path", t, F.lit(k)), F.lit(SKETCH)) + 1).cast("int")
    value = lambda t, k: F.substring("sketch", at(t, k), 1)
    split = F.transform(F.array(*[F.lit(t) for t in range(4)]), lambda t: F.xxhash64("path", t, value(t, 1), value(t, 2)))
    crowded = met.filter(F.col("n") > SKETCH_BLOCK).join(classes.select("same", "sketch"), "same").select("same", F.explode(split).alias("path"))
    buckets = met.filter(F.col("n") <= SKETCH_BLOCK).select("same", "path").unionAll(crowded).checkpoint()

    cells = _in_cells(buckets, "path", SKETCH_BLOCK).join(classes.select("same", "sketch"), "same")
    laid_out = cells.select("cell", "same", "sketch").repartition("cell").sortWithinPartitions("cell")
    return laid_out.mapInArrow(_compare_sketches, "a binary, b binary").distinct()


def _in_cells(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Cut groups (of two rows at least) into blocks of about ``size`` rows, and give every
    pair of blocks a ``cell`` that holds both; ``apart`` marks cells of two different blocks."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    block = F.pmod(F.xxhash64("same", F.lit("block")), F.col("blocks")).cast("int")
    pairs = rows.join(sizes, group).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return pairs.withColumn("cell", cell).withColumn("apart", F.col("block") != F.col("other")).drop("blocks", "other")


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (cell, same, block, apart, docs, grams): the documents each class is similar to in
    its cell, and another class of the cell that it hangs together with."""
    for batch in groups_in_order(batches):
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        block, docs = batch.column(2).to_numpy(zero_copy_only=False), batch.column(4).to_numpy(zero_copy_only=False)
        apart = batch.column(3).to_numpy(zero_copy_only=False)
        data, at = byte_column(batch.column(5))
        grams, at = data.view(np.uint64) if len(data) else np.zeros(0, np.uint64), at // 8
        edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        links, root = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for a, b in zip(edges[:-1], edges[1:]):
            alike = _alike(grams[at[a] : at[b]], at[a : b + 1] - at[a])
            if apart[a]:
                alike &= block[a:b, None] != block[None, a:b]
            links[a:b] = alike @ docs[a:b]
            root[a:b] = a + _spanning(b - a, *np.nonzero(alike))
        found = pa.array(np.flatnonzero(links))
        same = batch.column(1)
        yield pa.RecordBatch.from_arrays([same.take(found), same.take(pa.array(root[found.to_numpy()])), pa.array(links[found.to_numpy()])], ["a", "b", "links"])


def _alike(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the sets ``grams[at[i]:at[i + 1]]`` are similar, as a square of booleans."""
    sizes = np.diff(at)
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(len(sizes)), sizes)[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((len(sizes), int(column[b - 1]) - low + 1), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        common += has @ has.T
    alike = common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def similar_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", into: str = "near") -> DataFrame:
    """``docs`` with a struct column ``into``:

    * ``group``: the smallest key among all documents connected to this one by similar pairs;
    * ``n_links``: the number of other documents similar to this one, copies included;
    * ``first``: whether this document is the one to keep of its group.

    A text without words, null included, is similar to nothing.  Rows with equal key and text
    are copies of each other, and all of them count as first.  An existing column ``into``
    is replaced."""
    work_root(docs.sparkSession)
    digest = F.md5(F.coalesce(F.col(text), F.lit("")))
    described = docs.select(F.col(key).alias("key"), digest.alias("text_id"), describe(F.col(text)).alias("d"))
    described = described.select("key", "text_id", "d.*").filter("same is not null").checkpoint()
    classes = described.groupBy("same").agg(
        F.count("*").alias("docs"), F.min(F.struct("key", "text_id")).alias("least"), F.min("text_id").alias("text_id"),
        F.first("sketch").alias("sketch"), F.first("paths").alias("paths"),
    ).checkpoint()

    near = components(_candidates(classes))
    members = near.join(classes.select(F.col("same").alias("node"), "docs", "text_id"), "node").checkpoint()
    wanted = members.select("text_id").distinct()
    if members.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    members = _in_cells(members.withColumnRenamed("node", "same"), "root", SET_BLOCK)

    @arrow_udf("binary")
    def grams(column: pa.Array) -> pa.Array:
        data, at = byte_column(column)
        return pa.array([shingles(data[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())

    # Only texts of candidates move.
    texts = docs.select(digest.alias("text_id"), F.col(text).alias("text")).join(wanted, "text_id", "left_semi")
    texts = texts.dropDuplicates(["text_id"]).select("text_id", grams("text").alias("grams"))
    sets = members.join(texts, "text_id").select("cell", "same", "block", "apart", "docs", "grams")
    pairs = sets.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare_sets, "a binary, b binary, links bigint").checkpoint()

    # A group's name is its first key; classes without a link are groups of their own.
    groups = components(pairs.select("a", "b"))
    links = pairs.groupBy(F.col("a").alias("same")).agg(F.sum("links").alias("links"))
    named = classes.select("same", "docs", "least").join(groups.withColumnRenamed("node", "same"), "same", "left").join(links, "same", "left")
    named = named.withColumn("root", F.coalesce("root", "same"))
    least = named.groupBy("root").agg(F.min("least").alias("first"))
    result = named.join(least, "root").select("same", "first", (F.col("docs") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    facts = described.select("key", "text_id", "same").distinct().join(result, "same").select(F.col("key").alias("_key"), F.col("text_id").alias("_text"), "first", "n_links")

    kept = [F.col(c) for c in docs.columns if c != into]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(key).alias("key"), digest.alias("text_id"))
    joined = rows.join(facts, (F.col("text_id") == F.col("_text")) & F.col("key").eqNullSafe(F.col("_key")), "left")
    alone = F.col("first").isNull()
    is_first = alone | (F.col("key").eqNullSafe(F.col("first.key")) & (F.col("text_id") == F.col("first.text_id")))
    return joined.select("row.*", F.struct(
        F.when(alone, F.col("key")).otherwise(F.col("first.key")).alias("group"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), is_first.alias("first"),
    ).alias(into))


def keep_one(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest key.  Of
    rows equal in key and text one stays."""
    mark = spare_name(docs, "_near")
    marked = similar_groups(docs, text, key, into=mark).filter(F.col(f"{mark}.first")).withColumn(mark, F.md5(F.coalesce(F.col(text), F.lit(""))))
    return marked.dropDuplicates([key, mark]).drop(mark)
