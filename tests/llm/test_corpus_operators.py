"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import bit_model, contamination, language, mixing, nearest, quality, quotes, repeats, shingle_join, text_model, url_filter
from ledgerflow.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, row string, id long"


def _text(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    plain = [_text(rng, rng.randint(1, 150)) for _ in range(40)]
    shared = _text(rng, 60)
    edited = plain[0].split()
    edited[len(edited) // 2] = "changed"
    near = _text(rng, 120)
    close = near.split()
    close[3] = "other"
    odd = [None, "", " \n ", "é", "ab " * 400, "word", near, " ".join(close), plain[1], plain[1], " ".join(edited)]
    return [*plain, *odd, plain[2] + " " + shared, shared + " " + plain[3] + "é" * 150]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i else None, t, "en", f"s{i % 4}" if i % 9 else None, "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_and_common_prefixes_match_sorting():
    rng = np.random.default_rng(1)
    for size in [0, 1, 2, 3, *rng.integers(4, 60, 200)]:
        text = rng.integers(0, 3, size).astype(np.uint8) * 100
        raw = text.tobytes()
        order = suffix_array(text)
        assert list(order) == sorted(range(size), key=lambda i: raw[i:])
        before, shared = common_prefixes(text, order)
        for a, b in zip(order[:-1], order[1:]):
            common = next((k for k, (x, y) in enumerate(zip(raw[a:], raw[b:])) if x != y), min(size - a, size - b))
            assert (before[b], shared[b]) == (a, common)


@pytest.mark.parametrize("crowd", [2_000, 1])
def test_repeats_match_brute_force(docs, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = [(r.id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[i : i + 200] for _, b in rows for i in range(len(b) - 199))
    expected = []
    for key, b in rows:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        left = bytes(x for x, g in zip(b, gone) if not g)
        expected.append((key, int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
    found = repeats.find_repeats(docs).select("id", repeats.removal_digest(F.col("text"), F.col("repeats")).alias("d")).select("id", "d.*")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_passage_of_many_texts_is_not_sorted_in_one_group(spark, monkeypatch):
    rng = random.Random(6)
    shared = _text(rng, 100)
    texts = [f"{_text(rng, 60)} {shared} {_text(rng, 60)}" for _ in range(40)]
    search = repeats._search_shard

    def search_small_groups(batches):
        for batch in batches:
            assert max(Counter(batch.column(0).to_pylist()).values(), default=0) <= 5
            yield from search(iter([batch]))

    monkeypatch.setattr(repeats, "CROWD", 5)
    monkeypatch.setattr(repeats, "_search_shard", search_small_groups)
    left = repeats.remove_repeats(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(left) == 40 and not any(shared[:50] in r.text or shared[-50:] in r.text for r in left)


def test_similar_groups_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(shingle_join, "SKETCH_BLOCK", 2)  # crowded buckets and blocks even here
    monkeypatch.setattr(shingle_join, "SET_BLOCK", 2)
    rows = docs.select("id", "text").collect()
    sets = []
    for r in rows:
        w = contamination.words((r.text or "").encode())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    alike = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    expected = sorted((r.id, sum(alike(a, b) for b in sets) - bool(a)) for r, a in zip(rows, sets))
    found = shingle_join.similar_groups(docs, key="id")
    assert sorted(map(tuple, found.select("id", "near.n_links").collect())) == expected
    assert shingle_join.keep_one(docs, key="id").count() == found.select("near.group").distinct().count()


def test_leaks_match_brute_force(spark, docs, texts):
    items = [(1, " ".join(texts[7].split()[:12])), (2, texts[45].upper()), (3, None), (4, ""), (None, texts[8]), (2, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for key, text in items:
        w = contamination.words((text or "").encode())
        for i in range(max(0, len(w) - 9) or bool(w)):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(key))
    expected = []
    for r in docs.collect():
        w = contamination.words((r.text or "").encode())
        hit, found = set(), set()
        for window, keys in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= keys - {"None"}
        expected.append((r.id, len(w), len(hit), sorted(found)))
    for size in (100_000, 20):  # one automaton, and several
        rows = contamination.automata(benchmark, size=size)
        assert len(rows) == 1 or size == 20
        leaks = contamination.find_leaks(docs, benchmark).select("id", "leaks").collect()
        assert sorted((r.id, r.leaks.n_words, sum(s.end - s.start for s in r.leaks.spans), r.leaks["items"]) for r in leaks) == sorted(expected)
    kept = {r.id: r.text for r in contamination.remove_leaks(docs, benchmark).collect()}
    assert 8 not in kept and kept[12] == texts[12]


def test_mix_reaches_targets_and_repeats(docs):
    weights = mixing.cyclic_weights(docs, (3, 1, 2))
    run = lambda: sorted(map(str, mixing.mix(docs, weights).select("id", "source", "mix.*").collect()))
    assert run() == run()
    rows = mixing.mix(docs, weights).select("source", "mix.*").collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.1 * own[0].target


def test_every_one_of_many_languages_is_learned(spark):
    """Invented languages, each with letters of its own; one has most texts, and the sample is smaller
    than all texts."""
    rng, alphabet = random.Random(6), "abcdefghijklmnopqrstuvwxyz"
    alphabets = ["".join(rng.sample(alphabet, 5)) for _ in range(20)]
    rows = [(_text(rng, 40, letters), f"l{i:02}") for i, letters in enumerate(alphabets) for _ in range(600 if i == 0 else 50)]
    known = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit(known.filter("doc_id % 5 > 0"), per_language=80, languages=8)
    assert len(model.languages) == 20
    found = language.identify(known.filter("doc_id % 5 = 0"), model, into="found").select("lang", "found.lang").toDF("truth", "lang").collect()
    right = Counter(r.truth for r in found if r.lang == r.truth)
    assert len(right) == 20 and sum(right.values()) > 0.9 * len(found)


def test_language_is_learned_and_unknown_without_letters(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, 30, "abcdef" if i % 2 else "uvwxyzé"), "aa" if i % 2 else "zz") for i in range(120)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(known.filter("doc_id < 80"))
    found = language.identify(known.filter("doc_id >= 80"), model).select("lang", "language.*").toDF("truth", "lang", "score", "accepted").collect()
    assert all(r.truth == r.lang and r.accepted and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %")], "doc_id long, text string")
    assert {r.language.lang for r in language.identify(odd, model).collect()} == {"und"}


def test_quality_is_learned_from_document_labels(spark):
    rng = random.Random(3)
    junk = lambda t: " ".join(w + "###" for w in t.split())
    rows = [(i, _text(rng, 90) + "\n" + (_text(rng, 60) if i % 2 else junk(_text(rng, 60))), i % 2) for i in range(240)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(labelled.filter("doc_id < 160"))
    scored = quality.score(labelled.filter("doc_id >= 160"), model).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.quality == 1) for r in scored]) > 0.95
    assert quality.score(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().quality_score >= 0


def test_text_model_counts_exactly_and_scores_below_certainty(docs):
    scored = text_model.score_texts(docs.withColumn("learn", F.col("id") % 5 != 0), "learn").select("id", "model.*").collect()
    rows = docs.collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
    counts = Counter(w for r in rows if r.id % 5 for w in split(r.text))
    ends = sum(r.id % 5 != 0 for r in rows)
    total = sum(counts.values()) + ends
    base = {r.id: sum(np.log10((c + 1) / (total + len(counts) + 2)) for c in [*(counts[w] for w in split(r.text)), ends]) for r in rows}
    for r in scored:
        assert r.train_tokens == total and r.base_score == pytest.approx(base[r.id]) and r.score < 0


def test_text_model_reads_words_in_order(spark):
    # Made-up texts: each word is followed by one of two others.
    rng = np.random.default_rng(3)
    names = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnr"]

    def walk(size):
        at = [int(rng.integers(len(names)))]
        while len(at) < size:
            at.append((at[-1] * 7 + int(rng.integers(2)) + 1) % len(names))
        return [names[i] for i in at]

    rows = [(i, " ".join(walk(60)), True) for i in range(300)]
    for i in range(20):
        new = walk(60)
        rows += [(1000 + i, " ".join(new), False), (2000 + i, " ".join(rng.permutation(new)), False)]
    docs = spark.createDataFrame(rows, "id bigint, text string, learn boolean")
    found = {r.id: r for r in text_model.score_texts(docs, "learn").select("id", "model.*").collect()}
    for i in range(20):
        assert found[1000 + i].base_score == pytest.approx(found[2000 + i].base_score)
        assert found[1000 + i].score > found[2000 + i].score + 20
        assert found[1000 + i].score > found[1000 + i].base_score + 20


def test_text_model_learns_kinds_and_mixes_from_all_texts(spark, monkeypatch):
    # Made-up texts of two kinds; the first guess sees none of them.
    rows = [(i, " ".join(f"{'ab'[i % 2]}{(i * 7 + j * j) % 40}x" for j in range(50)), True) for i in range(200)]
    docs = spark.createDataFrame(rows, "id bigint, text string, learn boolean")
    mixers, average = [], bit_model.average
    monkeypatch.setattr(bit_model, "average", lambda learned, *guess: mixers.append((guess, average(learned, *guess))) or mixers[-1][1])
    monkeypatch.setattr(text_model, "_drawn", lambda *_: F.lit(False))
    text_model.score_texts(docs, "learn").count()
    assert len(mixers) == 2 and all(not np.allclose(guess[0], found[0]) for guess, found in mixers)

    apart = np.full((2, text_model.GROUPS), 1.0)
    apart[0, ::2] = 1.5
    share, usual = text_model.learn_kinds(docs.select("text"), np.array([0.5, 0.5]), apart / apart.sum(axis=1, keepdims=True))
    assert share.sum() == pytest.approx(1) and usual.sum(axis=1) == pytest.approx(1) and np.abs(usual[0] - usual[1]).sum() > 0.5


def test_codes_never_begin_one_another():
    times = np.random.default_rng(4).zipf(1.2, 500).clip(1, 10**6).astype(float)
    code, size = bit_model.shannon_codes(times)
    texts = sorted(format(c, f"0{n}b") for c, n in zip(code, size))
    assert all(not b.startswith(a) for a, b in zip(texts, texts[1:]))
    assert (size * times).sum() / times.sum() < -(times / times.sum() * np.log2(times / times.sum())).sum() + 1


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    good = rng.normal(size=(300, 16))
    good[7] = good[3]
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest.search(vectors, vectors.filter("vec_id % 50 = 0"), block=4).collect()}
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    right = 0
    for q in range(0, 300, 50):
        near = sorted((i for i in range(300) if i != q), key=lambda i: (-(unit[i] @ unit[q]), i))[:5]
        right += sum(found[q, k + 1] == i for k, i in enumerate(near))
    assert len(found) == 30 and right >= 28


def test_url_rules_and_trees(spark):
    urls = ["http://A.example.net/en/x?y", "https://example.net/fr/", "http://notnet", "http://example.com/de/1", "x.org/fr/", None, "http://a.org/fr/2#z", "http://net"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls * 5)], "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    found = {r.url: r["filter"] for r in url_filter.judge(pages, rules, trees=2).collect()}
    assert [found[u].rule for u in urls] == ["example.net/en/", "net/", None, "example.com/de/", None, None, "org/fr/", None]
    assert (found[urls[0]].host, found[urls[0]].path, found[None].host, found["x.org/fr/"].path) == ("a.example.net", "/en/x", "", "")
    assert {f.verdict for f in found.values()} <= {"allow", "block"}


def test_quotes_link_replies(spark):
    # Made-up messages.
    rows = [(1, 0, "Hello there\nHow are you?"), (1, 1, "> Hello  there\n> how are you\nFine."), (1, 2, ">> hello there\n> Fine.\nGood."), (2, 0, "> Fine.\nForwarded"), (None, 0, "> Fine."), (3, 0, None)]
    messages = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, text string")
    found = {(r.conv_id, r.turn): r for r in quotes.link_quotes(messages).collect()}
    first, second, third, other = (found[k] for k in [(1, 0), (1, 1), (1, 2), (2, 0)])
    assert len(found) == 6 and second.text == "Fine." and third.text == "Good."
    assert second.thread.reply_to == first.thread.id and third.thread.reply_to == second.thread.id
    assert (third.thread.root, third.thread.depth) == (first.thread.id, 2)
    assert other.thread.forwarded_from == second.thread.id and other.thread.depth == 0


def test_quotes_find_the_answered_message_among_equal_signatures(spark):
    # Made-up messages.
    signed = "\nBob Example\nExample Street 1"
    quote = lambda text: "> " + text.replace("\n", "\n> ") + "\nThanks."
    said = ["Shall we meet?" + signed, "Where?", "Yes." + signed, quote("Yes." + signed), quote("Shall we meet?" + signed)]
    # The lines of turn 5 come back one by one, but only it has both together.
    said += ["one\ntwo", "one", "two", quote("one\ntwo")]
    rows = [*[(5, turn, text) for turn, text in enumerate(said)], (1, 0, quote("Where?")), (1, 1, "Where?")]
    found = {(r.conv_id, r.turn): r.thread for r in quotes.link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    answers = {at: found[5, of].id for at, of in [(3, 2), (4, 0), (8, 5)]}
    assert {at: found[5, at].reply_to for at in answers} == answers
    assert found[1, 0].reply_to is None and found[1, 0].forwarded_from == found[5, 1].id


def test_empty_tables(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    pages = spark.createDataFrame([], "page_id long, url string")
    messages = spark.createDataFrame([], "conv_id long, turn long, text string")
    results = [
        repeats.remove_repeats(nothing), shingle_join.keep_one(nothing), contamination.remove_leaks(nothing, benchmark),
        mixing.repeat_rows(mixing.mix(nothing, mixing.cyclic_weights(nothing, (1,)))), language.identify(nothing, language.fit(nothing)),
        quality.score(nothing, quality.fit(nothing.withColumn("quality", F.lit(1)))), text_model.score_texts(nothing.withColumn("learn", F.lit(True)), "learn"),
        nearest.search(vectors, vectors), url_filter.judge(pages, {"net/": "block"}), quotes.link_quotes(messages),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_a_crowd_of_near_copies_gets_one_link_each(monkeypatch):
    monkeypatch.setattr(shingle_join, "PAIRS_HELD", 10_000)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 256, shingle_join.SKETCH).astype(np.uint8)
    copies = np.tile(base, (3_000, 1))
    copies[np.arange(3_000), rng.integers(0, shingle_join.SKETCH, 3_000)] += 1
    others = rng.integers(0, 256, (50, shingle_join.SKETCH)).astype(np.uint8)
    sketches = [x.tobytes() for x in np.concatenate([copies, others])]
    names = [str(i).encode() for i in range(len(sketches))]
    rows = pa.RecordBatch.from_arrays([pa.array([7] * len(names)), pa.array(names, pa.binary()), pa.array(sketches, pa.binary())], ["cell", "same", "sketch"])
    found = pa.Table.from_batches(shingle_join._compare_sketches(iter([rows[:1_000], rows[1_000:]])))
    assert found.num_rows == 2_999 and set(found["b"].to_pylist()) == {b"0"}


def test_quality_takes_labels_from_another_table(spark):
    texts = [(i, "Plain words in a row. " * 9 if i % 2 else "### $$ || ## " * 15) for i in range(60)]
    docs = spark.createDataFrame([*texts, texts[0]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(70)], "doc_id long, quality int")
    scored = quality.score(docs, quality.fit(docs, labels=labels))
    assert all((r.quality_score > 0.5) == (r.doc_id % 2 == 1) for r in scored.collect())


def test_columns_named_like_helpers_survive(spark):
    extra = ["_url", "_suffix", "_score", "row", "_near", "_leaks", "url"]
    rows = [(i, f"https://{host}/{i}?a={i}", *[f"{c}{i}" for c in extra]) for i, host in enumerate(["a.net", "b.org", "c.com", "x.org"] * 5)]
    table = spark.createDataFrame(rows, ["doc_id", "text", *extra])
    want = sorted(rows)
    judged = url_filter.judge(table, {"net/": "block", "org/": "allow"}, url="text")
    assert judged.columns == [*table.columns, "filter"]
    assert sorted(tuple(r)[:-1] for r in judged.collect()) == want
    benchmark = spark.createDataFrame([("a", _text(random.Random(1), 12))], "item_id string, text string")
    for kept in (shingle_join.keep_one(table), contamination.remove_leaks(table, benchmark)):
        assert kept.columns == table.columns and sorted(map(tuple, kept.collect())) == want
