"""The tree of shared beginnings of conversations: one node for every different sequence of
first turns.

A turn is named by 16 bytes, the MD5 of its role and text, and a conversation by the names of
its turns in a row.  Equal conversations are counted first, so only different ones remain;
these are sorted and cut into ranges.  Each task puts the keys of its range, a batch at a
time, into an adaptive radix tree and reads the nodes off where the path is a whole number of
turns long.  A node that neighbouring batches share is read off in each; all counts are such
that its parts add up.  So a beginning that very many conversations share, or very many copies
of one conversation, fill no task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.radix_tree import Node, common, insert
from ledgerflow.session import work_root

WIDTH = 16
_PARTS = "node binary, parent binary, depth bigint, first bigint, parent_first bigint, convs bigint, children bigint, leaves bigint, saved bigint, open boolean, parent_open boolean"


def read_off(keys: list[bytes], convs: list[int], firsts: list[int], sizes: list[list[int]], before: int, after: int) -> dict[str, list]:
    """The nodes of sorted, different keys, as columns of ``_PARTS``.

    ``before`` and ``after`` are the turns that the first and the last key share with the key before
    and after them, -1 without such a key.  ``sizes`` holds the text bytes of every turn."""
    root = Node(b"")
    for entry, key in enumerate(keys):
        insert(root, key, entry)
    last = len(keys) - 1
    out: dict[str, list] = {c.split()[0]: [] for c in _PARTS.split(", ")}
    above: list[int] = []

    # Down: number the nodes and name each by the MD5 of its path.
    out["node"].append(hashlib.md5(b"").digest())
    out["depth"].append(0)
    above.append(-1)
    todo, visited = [(root, -1, 0, hashlib.md5(b""), 0)], []
    while todo:
        node, parent, at, digest, row = todo.pop()
        digest, first_row, end = digest.copy(), len(above), at + len(node.path)
        fed = at
        for turn_end in range(at - at % WIDTH + WIDTH, end + 1, WIDTH):
            digest.update(node.path[fed - at : turn_end - at])
            fed = turn_end
            out["node"].append(digest.digest())
            out["depth"].append(turn_end // WIDTH)
            above.append(row)
            row = len(above) - 1
        digest.update(node.path[fed - at :])
        visited.append((node, parent, first_row, len(above)))
        todo += [(child, len(visited) - 1, end, digest, row) for child in node.in_order()]

    # Up: sums over the conversations and nodes below.
    n_rows = len(above)
    for column in ("first", "convs", "children", "leaves", "saved", "open"):
        out[column] = [0] * n_rows
    sums = [[0, None, 0, 0, 0, len(keys), -1] for _ in visited]
    for place in range(len(visited) - 1, -1, -1):
        node, parent, start, stop = visited[place]
        total, first, children, leaves, saved, low, high = sums[place]
        if node.entry is not None:
            e = node.entry
            total, first, low, high = total + convs[e], firsts[e] if first is None else min(first, firsts[e]), min(low, e), max(high, e)
            goes_on = e == last and after * WIDTH >= len(keys[e])
            leaves += high == e and not goes_on
        rows = list(range(stop - 1, start - 1, -1)) + ([0] if place == 0 else [])
        for row in rows:
            depth = out["depth"][row]
            size = sizes[low][depth - 1] if depth else 0
            begun, ends = low > 0 or depth > before, high < last or depth > after
            saved += total * size - size * begun
            for column, value in (("first", first), ("convs", total), ("children", children), ("leaves", leaves), ("saved", saved), ("open", not (begun and ends))):
                out[column][row] = value
            children = int(begun)
        if place:
            up = sums[parent]
            up[0] += total
            up[1] = first if up[1] is None else min(up[1], first)
            up[2] += children
            up[3] += leaves
            up[4] += saved
            up[5], up[6] = min(up[5], low), max(up[6], high)
    out["parent"] = [None if row < 0 else out["node"][row] for row in above]
    out["parent_first"] = [None if row < 0 else out["first"][row] for row in above]
    out["parent_open"] = [row >= 0 and out["open"][row] for row in above]
    return out


def _read_ranges(batches: Iterator[pa.RecordBatch], shared: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Nodes of every batch (part, key, convs, first, sizes) of one range of sorted keys."""
    schema = pa.schema([(name, {"binary": pa.binary(), "bigint": pa.int64(), "boolean": pa.bool_()}[kind]) for name, kind in (c.split() for c in _PARTS.split(", "))])
    held, before = None, -1

    def nodes(batch: dict[str, list], after: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(read_off(batch["key"], batch["convs"], batch["first"], batch["sizes"], before, after), schema)

    for batch in (b.to_pydict() for b in batches if b.num_rows):
        if held is None:
            before = shared[batch["part"][0]][0]
        else:
            meet = common(held["key"][-1], batch["key"][0]) // WIDTH
            yield nodes(held, meet)
            before = meet
        held = batch
    if held is not None:
        yield nodes(held, shared[held["part"][0]][1])


def _shared_turns(keys: DataFrame) -> dict[int, tuple[int, int]]:
    """For each range of sorted keys, the turns it shares with the ranges before and after it."""
    ends = keys.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("part")
    shared, previous = {}, None
    for r in ends.toLocalIterator():
        meet = -1
        if previous is not None:
            meet = common(bytes(previous.high), bytes(r.low)) // WIDTH
            shared[previous.part] = (shared[previous.part][0], meet)
        shared[r.part], previous = (meet, -1), r
    return shared


def build(turns: DataFrame, members: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(nodes, ends)`` of the tree of the conversations in ``turns``.

    ``nodes`` has one row per different sequence of first turns: ``node`` (its name), ``depth`` in turns,
    ``conv_id``, the smallest conversation that begins so, ``parent_conv_id``, that of the node a turn
    shorter (null at the root), ``n_convs`` that begin so, ``n_children``, ``n_leaves`` (nodes below or at
    this one without a child) and ``saved_bytes``: text bytes that storing each node's last turn
    once saves, here and below.  ``ends`` has ``conv_id`` and the ``node`` where each one ends.

    Turns are ordered by ``turn``, null first, then by name.  A null role or text counts as an
    empty one; repeated rows are turns of their own.  Rows without a conversation id are left
    out.  ``members`` (a table with the id column) adds conversations that have no turn.
    Without any conversation both tables are empty.  A conversation's turns, 20 bytes each,
    must fit a task's memory; nothing else is gathered."""
    work_root(turns.sparkSession)
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    name = F.md5(F.concat(F.md5(filled(role)), filled(text)))
    one = F.struct(F.col(turn).isNotNull().alias("known"), F.col(turn).alias("turn"), name.alias("name"), F.octet_length(filled(text)).alias("size"))
    rows = turns.filter(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), one.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.filter(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id")), allowMissingColumns=True)
    gathered = rows.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    convs = gathered.select("id", F.unhex(F.array_join("turns.name", "")).alias("key"), F.col("turns.size").alias("sizes")).checkpoint()

    different = convs.groupBy("key").agg(F.count("*").alias("convs"), F.min("id").alias("first"), F.first("sizes").alias("sizes"))
    ranges = different.repartitionByRange("key").sortWithinPartitions("key").checkpoint().withColumn("part", F.spark_partition_id())
    shared = _shared_turns(ranges)
    parts = ranges.select("part", "key", "convs", "first", "sizes").mapInArrow(lambda batches: _read_ranges(batches, shared), _PARTS).checkpoint()

    # Only beginnings shared across a border come in parts: at most two paths for each batch.
    sums = [F.sum(c).alias(c) for c in ("convs", "children", "leaves", "saved")]
    crossing = parts.filter("open").groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("first").alias("first"), *sums)
    crossing = crossing.checkpoint()
    columns = ["node", "parent", "depth", "first", "convs", "children", "leaves", "saved"]
    whole = parts.filter("not open").select(*columns, F.when(~F.col("parent_open"), F.col("parent_first")).alias("known"))
    nodes = whole.unionAll(crossing.select(*columns, F.lit(None).cast("bigint")))
    of_parent = crossing.select(F.col("node").alias("_node"), F.col("first").alias("_first"))
    nodes = nodes.join(of_parent, F.when(F.col("known").isNull(), F.col("parent")) == F.col("_node"), "left")
    return nodes.select(
        "node", "depth", F.col("first").alias("conv_id"), F.coalesce("known", "_first").alias("parent_conv_id"), F.col("convs").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"),
    ), convs.select(F.col("id").alias("conv_id"), F.unhex(F.md5("key")).alias("node"))


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from rows (node, id) in order."""
    now, digest = None, None
    for batch in batches:
        nodes, found = batch.column(0).to_pylist(), ([], [])
        ids = batch.column(1).cast(pa.string()).to_pylist()
        start = 0
        while start < len(nodes):
            stop = start + 1
            while stop < len(nodes) and nodes[stop] == nodes[start]:
                stop += 1
            text = ",".join(ids[start:stop]).encode()
            if nodes[start] == now:
                digest.update(b"," + text)
            else:
                if now is not None:
                    found[0].append(now)
                    found[1].append(digest.hexdigest())
                now, digest = nodes[start], hashlib.sha256(text)
            start = stop
        yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.binary()), pa.array(found[1], pa.string())], ["node", "digest"])
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], ["node", "digest"])


def end_digests(ends: DataFrame) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids: decimal, ascending and
    joined by commas.  Ids stream through, so a node may have any number of them."""
    laid_out = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return laid_out.mapInArrow(_digest_runs, "node binary, digest string")
