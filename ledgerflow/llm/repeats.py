"""Removal of passages that occur more than once anywhere in a corpus, with suffix arrays.

Every byte covered by a ``WINDOW``-byte string that also starts elsewhere is found exactly,
across all documents, without one suffix array of the whole corpus:

1. Each window is filed under an anchor, its ``GRAM``-byte substring of smallest hash.  Equal
   windows have equal anchors, and neighbouring windows mostly share one, so a text falls
   into a few overlapping parts.  Parts whose anchor occurs only once hold no repeat.
2. The distinct parts that are left are dealt out by anchor.  Each shard builds its suffix
   array by induced sorting and the permuted common prefixes; a window repeats where a
   neighbouring suffix shares at least ``WINDOW`` bytes.
3. What a part repeats is carried over to every place where the part occurs.

Where very many different parts share an anchor, as at the edges of a passage that many
documents hold, the hashes of their windows are counted instead, so no task holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm import byte_hash
from ledgerflow.llm.arrow_text import byte_column
from ledgerflow.llm.shingle_join import groups_in_order
from ledgerflow.llm.suffix_array import common_prefixes, suffix_array
from ledgerflow.session import work_root

WINDOW = 200
GRAM = 40
#: Different parts that may share an anchor before their windows are counted, not sorted.
CROWD = 2_000
#: Text that a task sorts in one go.
SHARD_BYTES = 1 << 20

# What the functions that run in tasks return.
PARTS = "struct<h: array<bigint>, p: array<bigint>, start: array<int>>"
CUT_PARTS = "array<struct<h: bigint, again: boolean, bytes: binary, p: bigint>>"
PART_WINDOWS = "array<struct<h: bigint, again: boolean, windows: array<bigint>, p: bigint>>"
DIGEST = "struct<n_removed: bigint, n_spans: bigint, kept_sha256: string>"


def parts(text: np.ndarray, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text's parts: hash of the anchor, hash of the part, its start and its end."""
    none = np.zeros(0, np.int64)
    if len(text) < WINDOW:
        return none, none, none, none
    sums = byte_hash.prefix_sums(text)
    at = np.arange(len(text) - gram + 1)
    grams = byte_hash.substrings(sums, at, at + gram)
    # The smallest hash in every window; of equal ones the leftmost.
    width = WINDOW - gram + 1
    low = np.uint64((1 << 28) - 1)
    keys = (grams & ~low) | at.astype(np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.uint64((1 << 64) - 1))
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(text) - WINDOW + 1
    anchor = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & low).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    stop = np.append(start[1:], windows) - 1 + WINDOW
    return grams[anchor[start]].view(np.int64), byte_hash.substrings(sums, start, stop).view(np.int64), start, stop


def _parts_of(column: pa.Array) -> pa.Array:
    data, at = byte_column(column)
    found = [parts(data[a:b]) for a, b in zip(at[:-1], at[1:])]
    columns = [np.concatenate([f[k] for f in found]).astype(t) for k, t in enumerate((np.int64, np.int64, np.int32))]
    offsets = pa.array(np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns], ["h", "p", "start"])


_CUT = pa.list_(pa.struct([("h", pa.int64()), ("again", pa.bool_()), ("bytes", pa.binary()), ("p", pa.int64())]))
_WINDOWS = pa.list_(pa.struct([("h", pa.int64()), ("again", pa.bool_()), ("windows", pa.list_(pa.int64())), ("p", pa.int64())]))


def _cut_parts(column: pa.Array, wanted: pa.Array) -> pa.Array:
    """The bytes of the wanted parts of each text."""
    data, at = byte_column(column)
    rows = []
    for i, want in enumerate(wanted):
        text = data[at[i] : at[i + 1]]
        rows.append([{"h": w["h"], "again": w["n"] > 1, "bytes": text[w["start"] : w["stop"]].tobytes(), "p": w["p"]} for w in want.as_py()])
    return pa.array(rows, _CUT)


def _hash_windows(column: pa.Array, wanted: pa.Array) -> pa.Array:
    """The hashes of all windows in the wanted parts of each text, in order."""
    data, at = byte_column(column)
    rows = []
    for i, want in enumerate(wanted):
        start = np.arange(at[i + 1] - at[i] - WINDOW + 1)
        hashes = byte_hash.substrings(byte_hash.prefix_sums(data[at[i] : at[i + 1]]), start, start + WINDOW).view(np.int64)
        rows.append([{"h": w["h"], "again": w["n"] > 1, "windows": hashes[w["start"] : w["stop"] - WINDOW + 1], "p": w["p"]} for w in want.as_py()])
    return pa.array(rows, _WINDOWS)


def repeated_windows(texts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Marks the positions of ``texts`` at which a window starts that starts elsewhere too.  Text
    ``i`` is ``texts[at[i]:at[i + 1]]`` and ends with a byte that no text holds otherwise."""
    order = suffix_array(texts)
    before, shared = common_prefixes(texts, order)
    room = np.repeat(at[1:], np.diff(at)) - 1 - np.arange(len(texts))
    found = np.flatnonzero((shared >= WINDOW) & (room >= WINDOW))
    marked = np.zeros(len(texts), bool)
    marked[found] = True
    marked[before[found]] = True
    return marked


def _covered(starts: np.ndarray) -> np.ndarray:
    """Edges (start, end, start, end ...) of what the windows at the marked positions cover."""
    steps = np.zeros(len(starts) + WINDOW + 1, np.int32)
    steps[: len(starts)] += starts
    steps[WINDOW : WINDOW + len(starts)] -= starts
    return np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(steps) > 0]).view(np.int8)))


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Covered ranges of rows (h, again, bytes, p) sorted by anchor."""
    for batch in groups_in_order(batches):
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        groups = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        data, at = byte_column(batch.column(2))
        low = 0
        while low < len(keys):
            high = groups[max(np.searchsorted(groups, low, "right"), np.searchsorted(at[groups], at[low] + SHARD_BYTES, "right") - 1)]
            yield _search(batch.slice(low, high - low), data[at[low] : at[high]], at[low : high + 1] - at[low])
            low = high


def _search(rows: pa.RecordBatch, data: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    # Each part gets one byte more, 0xFF, which UTF-8 never holds.
    n = rows.num_rows
    texts = np.full(len(data) + n, 0xFF, np.uint8)
    texts[np.arange(len(data)) + np.repeat(np.arange(n), np.diff(at))] = data
    at = at + np.arange(n + 1)
    marked = repeated_windows(texts, at)
    again = np.repeat(rows.column(1).to_numpy(zero_copy_only=False), np.diff(at))
    marked |= again & (np.repeat(at[1:], np.diff(at)) - 1 - np.arange(len(texts)) >= WINDOW)
    edges = _covered(marked)
    part = np.searchsorted(at, edges[::2], "right") - 1
    take = pa.array(part)
    return pa.RecordBatch.from_arrays([rows.column(0).take(take), rows.column(3).take(take), pa.array(edges[::2] - at[part]), pa.array(edges[1::2] - at[part])], ["h", "p", "low", "high"])


def _count_windows(parts_: DataFrame) -> DataFrame:
    """Covered ranges of rows (h, again, windows, p), from how often each window occurs."""
    windows = parts_.select("h", "p", "again", F.posexplode("windows").alias("at", "window"))
    times = windows.groupBy("h", "window").agg(F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("times"))
    found = windows.drop("again").join(times.filter("times > 1"), ["h", "window"])
    # All windows of a part hold its anchor, so they overlap and cover one range.
    return found.groupBy("h", "p").agg(F.min("at").cast("bigint").alias("low"), (F.max("at") + WINDOW).cast("bigint").alias("high"))


def find_repeats(docs: DataFrame, text: str = "text", into: str = "repeats") -> DataFrame:
    """``docs`` with a column ``into``: the ranges (start, end) of bytes that are covered by a
    ``WINDOW``-byte string that also starts elsewhere, in this or another row.  Ranges may
    overlap and come in no order; null where there are none.  Null and short texts repeat
    nothing.  An existing column ``into`` is replaced."""
    work_root(docs.sparkSession)
    long = F.octet_length(F.col(text)) >= WINDOW
    digest = F.unhex(F.md5(F.col(text)))
    described = docs.filter(long).select(digest.alias("id"), F.octet_length(F.col(text)).alias("size"), arrow_udf(_parts_of, PARTS)(F.col(text)).alias("parts"))
    texts = described.groupBy("id").agg(F.count("*").alias("copies"), F.first("size").alias("size"), F.first("parts").alias("parts"))
    texts = texts.withColumn("no", F.monotonically_increasing_id()).checkpoint()

    # Parts whose anchor another part has too, each with all its places.
    # A part ends with the last window before the next part's first.
    following = F.slice("parts.start", 2, F.greatest(F.size("parts.start"), F.lit(1)))
    places = texts.select("no", "size", F.inline(F.arrays_zip("parts.h", "parts.p", "parts.start", following))).toDF("no", "size", "h", "p", "start", "next")
    places = places.select("no", "h", "p", "start", F.coalesce(F.col("next") + WINDOW - 1, "size").alias("stop"))
    shared = places.groupBy("h").agg(F.count("*").alias("n")).filter("n > 1").select("h")
    places = places.join(shared, "h").checkpoint()
    distinct = places.groupBy("h", "p").agg(F.count("*").alias("n"), F.min(F.struct("no", "start", "stop")).alias("at"))
    crowds = distinct.groupBy("h").agg((F.count("*") > CROWD).alias("crowded"))
    wanted = distinct.join(crowds, "h").groupBy("at.no").agg(F.collect_list(F.struct("h", "p", "n", "at.start", "at.stop", "crowded")).alias("wanted"))
    wanted = wanted.join(texts.select("no", "id"), "no").select("id", "wanted")

    one = docs.filter(long).select(digest.alias("id"), F.col(text).alias("text")).dropDuplicates(["id"])
    held = one.join(wanted, "id")
    few, many = F.filter("wanted", lambda w: ~w["crowded"]), F.filter("wanted", lambda w: w["crowded"])
    cut = held.select(F.inline(arrow_udf(_cut_parts, CUT_PARTS)("text", few)))
    covered = cut.repartition("h").sortWithinPartitions("h").mapInArrow(_search_shard, "h bigint, p bigint, low bigint, high bigint")
    hashed = held.filter(F.size(many) > 0).select(F.inline(arrow_udf(_hash_windows, PART_WINDOWS)("text", many)))
    covered = covered.unionByName(_count_windows(hashed))

    ranges = places.join(covered, ["h", "p"]).select("no", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high")).alias("end"))
    ranges = ranges.groupBy("no").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("size").cast("bigint").alias("end")))
    found = texts.select("no", "id", "copies", "size").join(ranges, "no", "left")
    found = found.select(F.col("id").alias("_id"), F.when(F.col("copies") > 1, whole).otherwise(F.col("ranges")).alias("_ranges")).filter("_ranges is not null")
    kept = [F.col(c) for c in docs.columns if c != into]
    joined = docs.select(F.struct(*kept).alias("row"), digest.alias("id")).join(found, F.col("id") == F.col("_id"), "left")
    return joined.select("row.*", F.col("_ranges").alias(into))


def _merge(ranges: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["start"], r["end"]) for r in ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _rest(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    out, at = [], 0
    for a, b in ranges:
        out.append(text[at:a])
        at = b
    return b"".join([*out, text[at:]])


def _digest(column: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(column.cast(pa.binary()), ranges):
        merged = _merge(found.as_py() or [])
        rest = _rest(text.as_py() or b"", merged)
        rows.append({"n_removed": sum(b - a for a, b in merged), "n_spans": len(merged), "kept_sha256": hashlib.sha256(rest).hexdigest()})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def removal_digest(text: Column, ranges: Column) -> Column:
    """How many bytes and maximal runs the ranges remove, and the SHA-256 of the bytes left."""
    none = F.struct(F.lit(0).cast("bigint").alias("n_removed"), F.lit(0).cast("bigint").alias("n_spans"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("kept_sha256"))
    # Python functions see every row; the others' texts are kept from them.
    return F.when(ranges.isNull(), none).otherwise(arrow_udf(_digest, DIGEST)(F.when(ranges.isNotNull(), text), ranges))


def _text_left(column: pa.Array, ranges: pa.Array) -> pa.Array:
    rows = [_rest(text.as_py() or b"", _merge(found.as_py() or [])).decode(errors="ignore") for text, found in zip(column.cast(pa.binary()), ranges)]
    return pa.array(rows, pa.string())


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without their repeated passages.  A character cut in two goes as a whole, and a
    document of which nothing but white space is left goes too; others, null and short
    texts included, stay as they are."""
    found = find_repeats(docs, text, into="_repeats")
    left = found.withColumn(text, F.when(F.col("_repeats").isNull(), F.col(text)).otherwise(arrow_udf(_text_left, "string")(F.when(F.col("_repeats").isNotNull(), F.col(text)), F.col("_repeats"))))
    return left.filter(F.col("_repeats").isNull() | F.col(text).rlike(r"\S")).drop("_repeats")
