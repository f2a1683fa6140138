"""How likely every text is under a model of the corpus itself.

A text is its words, A-Z lower-cased, and an end.  All words of all training texts are counted,
and the frequent ones get a code of yes-or-no choices.  A context-mixing model (see
``bit_model``) reads a text in order and predicts the choices of each next word from the word
before, the two words before, and the kind of text that the words so far speak for.  How these
contexts went is counted over all training texts.  Every other word is one choice of the code,
and then a matter of how often it was seen and how likely it is spelled so, which a second
such model of the whole vocabulary says.

Frequent words are looked up in the task; the rare ones are joined with the table of all
words, which is as large as the corpus needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm import bit_model, byte_hash
from ledgerflow.llm.arrow_text import byte_column, row_blocks
from ledgerflow.session import work_root

#: Most frequent words that have a code; tasks hold them in memory.
FREQUENT = 150_000
#: Kinds of text, and the groups of words they are told apart by.
KINDS, GROUPS = 8, 4096
#: About how much gives the first guess at the kinds and the weights of the mixes: texts, words of each,
#: and words to spell.  From there on, all training texts and words are learned from.
SAMPLE_TEXTS, SAMPLE_WORDS, SAMPLE_SPELLED = 1000, 400, 60_000
#: Times that all training texts are read to find the kinds, and how fast weights still change.
KIND_ROUNDS, RATE = 2, 0.002
BLOCK_BYTES = 1 << 20
SLICE = 1 << 16
_TABLE_BITS = 20
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts: their bytes without the space between, offsets into these, the
    text each is from, and their hashes."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    start = np.flatnonzero(begins)
    letters = _LOWER[data[inside]]
    at = np.append((np.cumsum(inside) - 1)[start], len(letters))
    text = np.searchsorted(offsets, start, "right") - 1
    return letters, at, text, byte_hash.substrings(byte_hash.prefix_sums(letters), at[:-1], at[1:])


def _word_array(letters: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(letters)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of rows (text, learn), with how often the rows to learn from hold them."""
    for batch in batches:
        data, offsets = byte_column(batch.column(0))
        learn = batch.column(1).to_numpy(zero_copy_only=False)
        found = []
        for a, b in row_blocks(offsets, BLOCK_BYTES):
            letters, at, text, hashes = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            unique, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            times = np.bincount(which, learn[a + text], minlength=len(unique))
            found.append((unique, times, _word_array(letters, at).take(pa.array(first))))
        if found:
            unique, first, which = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_inverse=True)
            times = np.bincount(which, np.concatenate([f[1] for f in found]), minlength=len(unique)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([f[2] for f in found]).take(pa.array(first)), pa.array(times)], ["word", "times"])


def _groups(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The group of each word, by how it begins and ends; this tells usual words apart and puts
    rare ones with their like."""
    start, end = at[:-1], at[1:]
    size = np.minimum(end - start, 5)
    code = size.astype(np.uint64)
    for place in (start, np.minimum(start + 1, end - 1), np.maximum(end - 2, start), end - 1):
        code = code << np.uint64(8) | letters[place]
    return (byte_hash.mix(code) >> np.uint64(64 - GROUPS.bit_length() + 1)).astype(np.int64)


def find_kinds(counts: np.ndarray, rounds: int = 30, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the kinds, and of each group of words in each kind, from counts (text x group), by
    expectation maximisation."""
    rng = np.random.default_rng(seed)
    overall = (counts.sum(axis=0, dtype=float) + 0.5) / (counts.sum(dtype=float) + 0.5 * counts.shape[1])
    if not len(counts):
        return np.ones(1), overall[None, :]
    member = rng.dirichlet(np.ones(KINDS), len(counts))
    for _ in range(rounds):
        share = (member.sum(axis=0) + 1) / (len(counts) + KINDS)
        usual = (member.T.astype(np.float32) @ counts).astype(float) + 200 * overall
        usual /= usual.sum(axis=1, keepdims=True)
        odds = (counts @ np.log(usual.T).astype(np.float32)).astype(float) + np.log(share)
        member = np.exp(odds - odds.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
    return share, usual


@dataclass
class Lexicon:
    """Frequent words by hash, and the codes of all symbols: the words, any rare word, the end."""

    hashes: np.ndarray
    times: np.ndarray
    code: np.ndarray
    size: np.ndarray
    kinds: np.ndarray  # word group x kind: log odds
    kind_share: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, times: np.ndarray, total: int, ends: int, share: np.ndarray, usual: np.ndarray) -> tuple[Lexicon, int]:
        """From words in order of frequency, of ``total`` words and ``ends`` ends in training; also
        returns how many of the words are rare.  Where two words want one place in the table,
        the less frequent one counts as rare."""
        kept = np.sort(np.unique(hashes >> np.uint64(64 - _TABLE_BITS), return_index=True)[1])
        hashes, times = hashes[kept], times[kept]
        rare = total - int(times.sum())
        code, size = bit_model.shannon_codes(np.concatenate([times, [max(rare, 1), max(ends, 1)]]).astype(float))
        return cls(hashes, times, code, size, np.log(usual).T.astype(np.float32), np.log(share)), rare

    def __post_init__(self) -> None:
        slot = (self.hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        self.keys, self.symbol, self.base = np.zeros(1 << _TABLE_BITS, np.uint64), np.zeros(1 << _TABLE_BITS, np.int32), np.zeros(1 << _TABLE_BITS)
        self.keys[slot], self.symbol[slot], self.base[slot] = self.hashes, np.arange(len(slot)), np.log10(self.times + 1.0)

    def __reduce__(self) -> tuple:
        """The table is built anew where it is used, as it is larger than what it holds."""
        return type(self), (self.hashes, self.times, self.code, self.size, self.kinds, self.kind_share)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the table, and whether it is there."""
        slot = (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        return slot, self.keys[slot] == hashes

    def read(self, letters: np.ndarray, at: np.ndarray, text: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The symbols of some texts in order, each text closed by an end; the hashes of their
        contexts (context x symbol); and the text of each."""
        rare, end = len(self.code) - 2, len(self.code) - 1
        slot, known = self.find(hashes)
        group = _groups(letters, at)
        place = np.arange(len(text)) + text
        symbol, seen = np.full((2, len(text) + texts), end)
        symbol[place] = np.where(known, self.symbol[slot], rare)
        seen[place] = np.where(known, self.symbol[slot], end + 1 + group)
        one = np.concatenate([[end], seen[:-1]])
        two = np.where(one == end, end, np.concatenate([[end, end], seen[:-2]])[: len(seen)])
        # What the words before say about the kind of text.
        heads = np.searchsorted(text, np.arange(texts))
        owner = np.repeat(np.arange(texts), np.bincount(text, minlength=texts) + 1)
        so_far = np.concatenate([np.zeros((1, self.kinds.shape[1])), np.cumsum(self.kinds[group], axis=0, dtype=float)])
        odds = so_far[np.arange(len(owner)) - owner] - so_far[heads][owner] + self.kind_share
        kind = odds.argmax(axis=1)
        keyed = [(one << 20 | two) * 4, kind * 4 + 1, one * 4 + 2]
        return symbol, np.stack([byte_hash.mix(k.astype(np.uint64)) for k in keyed]), owner

    def choices(self, symbol: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return bit_model.code_choices(self.code[symbol], self.size[symbol], contexts)


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, tuple]]:
    """Ranges of rows and their words."""
    data, offsets = byte_column(column)
    for a, b in row_blocks(offsets, BLOCK_BYTES):
        yield a, b, words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])


def _sum_counts(rows: DataFrame, contexts: int, choices: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]) -> np.ndarray:
    """Counts of all choices that the rows hold.  Each task fills tables of a fixed size, which are
    added up slice by slice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = bit_model.no_counts(contexts)
        for batch in batches:
            for slots, made in choices(batch):
                bit_model.count(counts, slots, made)
        parts = counts.reshape(-1, SLICE)
        used = np.flatnonzero(parts.any(axis=1))
        packed = [pa.compress(parts[i].astype(np.int64).tobytes(), "zstd", asbytes=True) for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed, pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(pa.decompress(packed.as_buffer(), SLICE * 8, "zstd"), np.int64)
                sums[i] = sums[i] + part if i in sums else part
        packed = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(packed, pa.binary())], ["slice", "counts"])

    kind = "slice bigint, counts binary"
    out = np.zeros((contexts * (2 << bit_model.SLOT_BITS) // SLICE, SLICE), np.float32)
    for row in rows.mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect():
        out[row["slice"]] = np.frombuffer(pa.decompress(bytes(row["counts"]), SLICE * 8, "zstd"), np.int64)
    return out.reshape(contexts, -1)


def _learn_mix(rows: DataFrame, counts: np.ndarray, choices: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]], guess: tuple[np.ndarray, np.ndarray]) -> bit_model.Mixer:
    """A mixer whose weights and corrections all choices of the rows have a part in."""
    packed, shape, (weights, fix) = pa.compress(counts.tobytes(), "zstd", asbytes=True), counts.shape, guess

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = None
        for batch in batches:
            for slots, made in choices(batch):
                if learner is None:
                    table = np.frombuffer(pa.decompress(packed, int(np.prod(shape)) * 4, "zstd"), np.float32).reshape(shape)
                    learner = bit_model.Learner(table, weights)
                learner.take(slots, made, RATE)
        if learner is not None:
            yield pa.RecordBatch.from_arrays([pa.array([learner.packed()], pa.binary())], ["learned"])

    learned = [bytes(r[0]) for r in rows.mapInArrow(learn, "learned binary").collect()]
    return bit_model.Mixer(counts, *bit_model.average(learned, weights, fix))


def _drawn(key: str, size: int, of: int) -> Column:
    """Whether a row belongs to an even sample of about ``size`` among ``of``."""
    return F.pmod(F.xxhash64(F.md5(F.col(key))), F.lit(1 << 30)) < int(min(1.0, size / max(of, 1)) * (1 << 30))


def _fit_spelling(vocabulary: DataFrame, distinct: int) -> bit_model.Mixer:
    """Learn how words are spelled from the whole vocabulary, every word once, as new ones are."""
    seen = vocabulary.filter("times > 0").select("word")

    def choices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        letters, at = byte_column(batch.column(0))
        for low in range(0, len(at) - 1, bit_model.CHUNK):
            ends = at[low : low + bit_model.CHUNK + 1]
            yield bit_model.spelling_choices(letters[ends[0] : ends[-1]], ends - ends[0])[:2]

    counts = _sum_counts(seen, 5, choices)
    sample = sorted(bytes(r[0]) for r in seen.filter(_drawn("word", SAMPLE_SPELLED, distinct)).collect())

    def draw(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        picked = [sample[i] for i in rng.integers(0, len(sample), 256)]
        return bit_model.spelling_choices(np.frombuffer(b"".join(picked), np.uint8), np.cumsum([0] + [len(w) for w in picked]))[:2]

    return _learn_mix(seen, counts, choices, bit_model.first_guess(counts, draw if sample else None, [0.6, 0.0, 0.1, 0.1, 0.3]))


def _fit_reading(texts: DataFrame, sample: DataFrame, lexicon: Lexicon) -> bit_model.Mixer:
    """Learn which words follow, and how to mix the contexts, from all ``texts``; a ``sample`` gives the
    first guess at the mix."""

    def choices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a, b, found in _blocks(batch.column(0)):
            symbol, contexts, _ = lexicon.read(*found, b - a)
            for low in range(0, len(symbol), bit_model.CHUNK):
                part = slice(low, low + bit_model.CHUNK)
                yield lexicon.choices(symbol[part], contexts[:, part])[:2]

    @arrow_udf("binary")
    def spread(column: pa.Array) -> pa.Array:
        out = []
        for a, b, found in _blocks(column):
            symbol, contexts, owner = lexicon.read(*found, b - a)
            for i in range(b - a):
                first, last = np.searchsorted(owner, [i, i + 1])
                at = np.linspace(first, last - 1, min(last - first, SAMPLE_WORDS)).astype(int)
                out.append(np.vstack([symbol[at].astype(np.uint64), contexts[:, at]]).T.tobytes())
        return pa.array(out, pa.binary())

    counts = _sum_counts(texts, 3, choices)
    rows = sorted(bytes(r[0]) for r in sample.select(spread("text")).collect())
    tokens = np.frombuffer(b"".join(rows), np.uint64).reshape(-1, 4).T

    def draw(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        at = rng.integers(0, tokens.shape[1], 512)
        return lexicon.choices(tokens[0, at].astype(np.int64), tokens[1:, at])[:2]

    return _learn_mix(texts, counts, choices, bit_model.first_guess(counts, draw if tokens.size else None, [0.3, 0.4, 0.3]))


def _kind_counts(sample: DataFrame) -> np.ndarray:
    """Counts of word groups in each text of a sample."""

    @arrow_udf("binary")
    def count(column: pa.Array) -> pa.Array:
        data, at = byte_column(column)
        one = lambda x: np.bincount(_groups(*words(x, np.array([0, len(x)]))[:2]), minlength=GROUPS).astype(np.float32).tobytes()
        return pa.array([one(data[a:b]) for a, b in zip(at[:-1], at[1:])], pa.binary())

    rows = sorted(bytes(r[0]) for r in sample.select(count("text")).collect())
    return np.stack([np.frombuffer(r, np.float32) for r in rows]) if rows else np.zeros((0, GROUPS), np.float32)


def learn_kinds(texts: DataFrame, share: np.ndarray, usual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kinds of all ``texts``, by further rounds of expectation maximisation from a first guess."""
    for _ in range(KIND_ROUNDS):
        odds, before = np.log(usual).T.astype(np.float32), np.log(share)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(before), GROUPS + 1))
            for batch in batches:
                for a, b, (letters, at, text, _) in _blocks(batch.column(0)):
                    group = _groups(letters, at)
                    said = np.stack([np.bincount(text, kind[group], minlength=b - a) for kind in odds.T], axis=1) + before
                    member = np.exp(said - said.max(axis=1, keepdims=True))
                    member /= member.sum(axis=1, keepdims=True)
                    for k, part in enumerate(member.T):
                        sums[k, :GROUPS] += np.bincount(group, part[text], minlength=GROUPS)
                    sums[:, GROUPS] += member.sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()], pa.binary())], ["sums"])

        total = np.zeros((len(share), GROUPS + 1))
        for row in texts.mapInArrow(count, "sums binary").collect():
            total += np.frombuffer(bytes(row[0]), np.float32).reshape(total.shape)
        words_of, members = total[:, :GROUPS], total[:, GROUPS]
        overall = (words_of.sum(axis=0) + 0.5) / (words_of.sum() + 0.5 * GROUPS)
        share = (members + 1) / (members.sum() + len(share))
        usual = words_of + 200 * overall
        usual /= usual.sum(axis=1, keepdims=True)
    return share, usual


def score_texts(docs: DataFrame, learn: str, text: str = "text", into: str = "model") -> DataFrame:
    """``docs`` with, in place of the text, a struct column ``into``: ``n_tokens``, the words and one end; ``n_known``, those seen
    in training; ``train_tokens``; ``base_score``, the log10 likelihood under counts plus one;
    and ``score``, that under the model.

    The boolean column ``learn`` says which rows train the model (null: not).  A null text is an
    empty one.  Without any row to learn from, every word is unknown.  An existing column
    ``into`` is replaced."""
    work_root(docs.sparkSession)
    learns = F.coalesce(F.col(learn), F.lit(False))
    counted = docs.select(F.col(text).alias("text"), learns.alias("learn")).mapInArrow(_count_words, "word binary, times bigint")
    vocabulary = counted.groupBy("word").agg(F.sum("times").alias("times")).checkpoint()
    texts = docs.filter(learns).select(F.col(text).alias("text"))
    ends = texts.count()
    sums = vocabulary.filter("times > 0").agg(
        F.sum("times").alias("n"), F.count("*").alias("v"), F.count_if(F.col("times") == 1).alias("once"), F.count_if(F.col("times") == 2).alias("twice")
    ).first()
    n, total, distinct = sums["n"] or 0, (sums["n"] or 0) + ends, sums["v"] + (ends > 0)
    floor = float(np.log10(total + distinct + 1))

    sample = texts.filter(F.length("text") > 0).filter(_drawn("text", SAMPLE_TEXTS, ends))
    share, usual = learn_kinds(texts, *find_kinds(_kind_counts(sample)))
    # Words seen once stand for those never seen, so they have no code.
    frequent = vocabulary.filter("times > 1").orderBy(F.desc("times"), "word").limit(FREQUENT).toArrow()
    letters, at = byte_column(frequent.column(0).combine_chunks() if len(frequent) else pa.array([], pa.binary()))
    hashes = byte_hash.substrings(byte_hash.prefix_sums(letters), at[:-1], at[1:])
    lexicon, rare_total = Lexicon.of(hashes, frequent.column(1).to_numpy().astype(np.int64), n, ends, share, usual)
    reading = _fit_reading(texts, sample, lexicon)
    spelling = _fit_spelling(vocabulary, sums["v"])
    # A rare word is new as often as words were seen once, and was seen once as often as twice.
    new = (sums["once"] + 1) / (rare_total + 2 * sums["twice"] + 1)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, at = byte_column(batch.column(0))
            times, likely = batch.column(1).to_numpy(zero_copy_only=False), np.zeros(len(at) - 1)
            for low in range(0, len(likely), bit_model.CHUNK):
                ends = at[low : low + bit_model.CHUNK + 1]
                slots, made, word = bit_model.spelling_choices(letters[ends[0] : ends[-1]], ends - ends[0])
                likely[low : low + len(ends) - 1] = np.bincount(word, spelling.log10(slots, made), minlength=len(ends) - 1)
            odds = (1 - new) * times / max(rare_total, 1) + new * 10**likely
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.log10(odds + 1e-300))], ["word", "times", "spelled"])

    @arrow_udf("struct<n: bigint, known: bigint, base: double, read: double, rare: array<binary>>")
    def look_up(column: pa.Array) -> pa.Array:
        return _look_up(column, lexicon, reading)

    scored = vocabulary.mapInArrow(spell, "word binary, times bigint, spelled double")
    kept = [F.col(c) for c in docs.columns if c not in (into, text)]
    looked = docs.select(F.struct(*kept).alias("row"), look_up(F.col(text)).alias("l"))
    looked = looked.withColumn("no", F.monotonically_increasing_id()).checkpoint()
    rare = looked.select("no", F.explode("l.rare").alias("word")).join(scored, "word")
    rare = rare.groupBy("no").agg(
        F.sum((F.col("times") > 0).cast("bigint")).alias("known"), F.sum(F.log10(F.col("times") + 1)).alias("base"), F.sum("spelled").alias("read")
    )
    joined = looked.join(rare.select(F.col("no").alias("_no"), F.struct("known", "base", "read").alias("r")), F.col("no") == F.col("_no"), "left")
    both = lambda name: F.col(f"l.{name}") + F.coalesce(F.col(f"r.{name}"), F.lit(0))
    tokens = F.col("l.n") + 1
    result = F.struct(
        tokens.alias("n_tokens"), (both("known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (both("base") + float(np.log10(ends + 1)) - tokens * floor).alias("base_score"), both("read").alias("score"),
    )
    return joined.select("row.*", result.alias(into))


def _look_up(column: pa.Array, lexicon: Lexicon, reading: bit_model.Mixer) -> pa.Array:
    n = len(column)
    sums, rare, rare_in = np.zeros((4, n)), [], [np.zeros(0, np.int64)]
    for a, b, (letters, at, text, hashes) in _blocks(column):
        slot, known = lexicon.find(hashes)
        sums[0, a:b] = np.bincount(text, minlength=b - a)
        sums[1, a:b] = np.bincount(text, known, minlength=b - a)
        sums[2, a:b] = np.bincount(text, np.where(known, lexicon.base[slot], 0), minlength=b - a)
        symbol, contexts, owner = lexicon.read(letters, at, text, hashes, b - a)
        for low in range(0, len(symbol), bit_model.CHUNK):
            part = slice(low, low + bit_model.CHUNK)
            slots, made, word = lexicon.choices(symbol[part], contexts[:, part])
            sums[3, a:b] += np.bincount(owner[part][word], reading.log10(slots, made), minlength=b - a)
        unknown = np.flatnonzero(~known)
        rare.append(_word_array(letters, at).take(pa.array(unknown)))
        rare_in.append(a + text[unknown])
    ends = np.concatenate([[0], np.cumsum(np.bincount(np.concatenate(rare_in), minlength=n))]).astype(np.int32)
    rare_words = pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(rare) if rare else pa.array([], pa.binary()))
    whole = [pa.array(s.astype(np.int64)) for s in sums[:2]]
    return pa.StructArray.from_arrays([*whole, pa.array(sums[2]), pa.array(sums[3]), rare_words], ["n", "known", "base", "read", "rare"])
