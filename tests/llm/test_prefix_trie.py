"""The tree of shared beginnings against one built with dictionaries, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerflow.llm import prefix_trie, radix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, id string"


def test_radix_tree_keeps_every_key_in_order():
    rng = random.Random(2)
    keys = sorted({bytes(rng.choice([0, 1, 7, 255, rng.randrange(256)]) for _ in range(rng.randint(0, 6))) for _ in range(4_000)})
    root = radix_tree.Node(b"")
    for entry in rng.sample(range(len(keys)), len(keys)):
        radix_tree.insert(root, keys[entry], entry)
    found, widths, todo = [], set(), [(root, b"")]
    while todo:
        node, path = todo.pop()
        path += node.path
        if node.entry is not None:
            found.append((path, node.entry))
        below = list(node.in_order())
        assert [n.path[0] for n in below] == sorted(n.path[0] for n in below)
        widths.add("direct" if node.branches is None else "indexed" if len(node.branches) == 256 else "sorted")
        todo += [(n, path) for n in reversed(below)]
    assert found == [(k, i) for i, k in enumerate(keys)]
    assert widths == {"direct", "indexed", "sorted"}


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(9)
    rows = []
    for conv in range(120):
        length = rng.choice([1, 2, 3, 5, 8])
        texts = [rng.choice(["hi", "yes", "no é", "", None]) for _ in range(length)]
        rows += [(conv, i, "user" if i % 2 else None, t) for i, t in enumerate(texts)]
    rows += [(200 + c, i, "user", "same") for c in range(60) for i in range(3)]  # copies of one conversation
    rows += [(300, i, "user", f"{i}") for i in range(500)]  # a long one
    rows += [(301, i, "user", f"{i}") for i in range(450)] + [(301, None, "user", "first")]
    rows += [(302, 1, "user", "again"), (302, 1, "user", "again"), (303, 1, "user", "x" * 2_000_000), (None, 1, "user", "no id")]
    return rows


def brute(rows, extra=()):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    ends = {c: tuple(t[2:] for t in sorted(v)) for c, v in convs.items()} | {c: () for c in extra}
    members = defaultdict(list)
    for conv, path in ends.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    below = defaultdict(lambda: [0, 0, 0])
    for path in sorted(members, key=len, reverse=True):
        own = below[path]
        own[1] = own[1] or 1
        own[2] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            up = below[path[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + own[1], up[2] + own[2]
    first = {path: min(found) for path, found in members.items()}
    rows = sorted(((first[p], len(p), first[p[:-1]] if p else None, len(m), *below[p]) for p, m in members.items()), key=str)
    digests = defaultdict(list)
    for conv in sorted(ends):
        digests[ends[conv]].append(str(conv))
    return rows, sorted(hashlib.sha256(",".join(d).encode()).hexdigest() for d in digests.values())


@pytest.mark.parametrize("batch", ["10000", "4"])
def test_equals_a_tree_of_dictionaries(spark, turns, batch):
    table = spark.createDataFrame([(*r, "clash", "clash") for r in turns], SCHEMA).repartition(4)
    members = spark.createDataFrame([(300,), (900,), (901,), (None,)], "conv_id long")
    changed = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        nodes, ends = prefix_trie.build(table, members)
        digests = prefix_trie.end_digests(ends)
        got, got_digests = sorted((tuple(r)[2:3] + (r.depth,) + tuple(r)[3:] for r in nodes.collect()), key=str), sorted(r.digest for r in digests.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert (got, got_digests) == brute(turns, extra=[900, 901])


def test_no_conversations(spark, turns):
    nodes, ends = prefix_trie.build(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == ends.count() == 0
    only = spark.createDataFrame([(5,)], "conv_id long")
    nodes, _ = prefix_trie.build(spark.createDataFrame([], SCHEMA), only)
    assert [tuple(r)[1:] for r in nodes.collect()] == [(0, 5, None, 1, 0, 1, 0)]
