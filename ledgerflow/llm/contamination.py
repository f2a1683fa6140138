"""Benchmark decontamination with a generalised suffix automaton.

The automaton of all test items recognises every word sequence that occurs in one of
them.  Documents are streamed through it word by word; it always knows the longest
run of words, ending at the current one, that some item holds.  Where that run
reaches the window length, the document repeats a passage of a test item.  An item
shorter than the window counts when it occurs as a whole.

Most words of most documents cannot be part of such a run, because a pair of
neighbouring words occurs in no item; they are skipped before the automaton.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.names import spare_name

WINDOW = 10
#: Words of test items that one automaton holds; more items take further automata.
AUTOMATON_WORDS = 100_000
_PAIR_BITS = 22
# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class SuffixAutomaton:
    """Built from (item id, words) pairs; items of no words are left out."""

    items: list[tuple[str | None, list[bytes]]]
    window: int = WINDOW
    ids: dict[bytes, int] = field(default_factory=dict)
    length: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    step: list[dict[int, int]] = field(default_factory=lambda: [{}])

    def __post_init__(self) -> None:
        self.items = [(k, w) for k, w in self.items if w]
        self.shortest = min([self.window, *(len(w) for _, w in self.items)])
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        ends = []
        for key, item in self.items:
            codes = [self.ids.setdefault(w, len(self.ids)) for w in item]
            self.pairs[_pair_slots(np.array(codes))] = True
            state = 0
            for code in codes:
                state = self._extend(state, code)
            ends.append((key, codes, state))
        self.items = []
        # The items behind each window: at every window end, the state whose strings
        # include exactly those last words.
        self.owners: dict[int, set] = defaultdict(set)
        self.whole: dict[int, set] = defaultdict(set)
        for key, codes, end in ends:
            if len(codes) < self.window:
                self.whole[end].add(key)
                continue
            state = 0
            for n, code in enumerate(codes, 1):
                state = self.step[state][code]
                if n >= self.window:
                    self.owners[self._window_state(state)].add(key)

    def _extend(self, last: int, code: int) -> int:
        if code in self.step[last]:
            found = self.step[last][code]
            return found if self.length[found] == self.length[last] + 1 else self._split(last, code, found)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and code not in self.step[last]:
            self.step[last][code] = new
            last = self.link[last]
        if last >= 0:
            found = self.step[last][code]
            self.link[new] = found if self.length[found] == self.length[last] + 1 else self._split(last, code, found)
        return new

    def _split(self, last: int, code: int, found: int) -> int:
        copy = self._state(self.length[last] + 1, self.link[found], dict(self.step[found]))
        self.link[found] = copy
        while last >= 0 and self.step[last].get(code) == found:
            self.step[last][code] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, link: int, step: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges that occurrences of windows cover (merged, in order), and the items
        they are from."""
        codes = np.fromiter(map(self.ids.get, text, _unknown), np.int64, len(text))
        spans, found = [], set()
        for a, b in self._candidates(codes):
            state = run = 0
            for at, code in enumerate(codes[a:b].tolist(), a + 1):
                while state and code not in self.step[state]:
                    state = self.link[state]
                    run = self.length[state]
                state = self.step[state].get(code, 0)
                run = run + 1 if state else 0
                size = 0
                if run >= self.window:
                    size = self.window
                    found |= self.owners[self._window_state(state)]
                if self.whole:
                    up = state if run >= self.length[state] else self.link[state]
                    while up > 0:
                        if up in self.whole:
                            size = max(size, self.length[up])
                            found |= self.whole[up]
                        up = self.link[up]
                if size:
                    start = at - size
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, found

    def _candidates(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Ranges of words in which every neighbouring pair may be in an item, as long as
        the shortest window at least."""
        if len(codes) < self.shortest or not self.ids:
            return []
        good = codes >= 0 if self.shortest == 1 else (codes[1:] >= 0) & (codes[:-1] >= 0) & self.pairs[_pair_slots(codes)]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], good.view(np.int8), [0]])))
        more = 0 if self.shortest == 1 else 1
        return [(a, b + more) for a, b in edges.reshape(-1, 2).tolist() if b + more - a >= self.shortest]


class _Always:
    """An endless supply of -1, for words that no item holds."""

    def __iter__(self):
        return self

    def __next__(self) -> int:
        return -1


_unknown = _Always()


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    mixed = (codes[:-1].astype(np.uint64) << np.uint64(32)) + codes[1:].astype(np.uint64)
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def automata(benchmark: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW, size: int = AUTOMATON_WORDS) -> list[SuffixAutomaton]:
    """Automata of the test items, ``size`` words in each.  Items are fetched one partition
    at a time; one of more words is cut into parts that share ``window - 1`` words."""
    built, block, held = [], [], 0
    for row in benchmark.select(F.col(key).cast("string"), F.col(text)).filter(F.col(text).isNotNull()).toLocalIterator():
        item = words(row[1].encode())
        for start in range(0, max(1, len(item) - window + 1), size):
            part = item[start : start + size + window - 1]
            if block and held + len(part) > size:
                built.append(SuffixAutomaton(block, window))
                block, held = [], 0
            block.append((row[0], part))
            held += len(part)
    return [*built, SuffixAutomaton(block, window)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "item_id", item_text: str = "text", window: int = WINDOW, into: str = "leaks") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``; ``spans``, the word ranges
    (start, end) inside occurrences of test-item windows; and ``items``, the ids of those
    items as text (a null id is not listed).  Null and empty texts have no words.  An
    existing column of that name is replaced."""
    kind = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"
    found = F.lit(None).cast(kind)
    for automaton in automata(benchmark, key, item_text, window):
        found = arrow_udf(_streamer(automaton), kind)(F.col(text), found)
    return docs.withColumn(into, found)


def _streamer(automaton: SuffixAutomaton) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """A function of a text column and of what earlier automata found in it."""

    def stream(column: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for value, old in zip(column.cast(pa.binary()), before):
            text = words(value.as_py() or b"")
            spans, items = automaton.matches(text)
            if old.is_valid:
                spans = _merged(spans + [(s["start"], s["end"]) for s in old["spans"].as_py()])
                items = items | set(old["items"].as_py())
            rows.append({"n_words": len(text), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items - {None})})
        return pa.array(rows, _LEAKS)

    return stream


_LEAKS = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", min_span: int = WINDOW, max_share: float = 0.5, **options) -> DataFrame:
    """``docs`` without the word ranges of at least ``min_span`` words that repeat test items,
    and without the documents of which such ranges cover more than ``max_share``.  Other
    documents, null texts included, stay as they are."""

    @arrow_udf("string")
    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_without(t.as_py(), s.as_py()) for t, s in zip(column.cast(pa.binary()), spans)], pa.string())

    mark = spare_name(docs, "_leaks")
    found = find_leaks(docs, benchmark, text, into=mark, **options)
    long = F.filter(F.col(f"{mark}.spans"), lambda s: s["end"] - s["start"] >= min_span)
    covered = F.aggregate(long, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    kept = found.withColumn(mark, F.struct(long.alias("spans"), (covered / F.greatest(F.col(f"{mark}.n_words"), F.lit(1))).alias("share")))
    kept = kept.filter(F.col(f"{mark}.share") <= max_share)
    leaky = F.size(f"{mark}.spans") > 0
    return kept.withColumn(text, F.when(leaky, cut(F.when(leaky, F.col(text)), F.col(f"{mark}.spans"))).otherwise(F.col(text))).drop(mark)


def _without(text: bytes | None, spans: list[dict]) -> bytes | None:
    """The text without the given word ranges; what stands between words of a range goes too."""
    if not text or not spans:
        return text
    plain = np.frombuffer(text.translate(_WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], plain, [False]]).view(np.int8))).reshape(-1, 2)
    out, at = [], 0
    for s in spans:
        out.append(text[at : edges[s["start"], 0]])
        at = int(edges[s["end"] - 1, 1])
    return b"".join([*out, text[at:]])
