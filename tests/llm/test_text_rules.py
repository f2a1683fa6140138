"""Quality rules against counts in plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import text_rules

SCHEMA = "doc_id long, text string, lang string, words string, rules string"
#: Made-up common words of two languages.
COMMON = {"aa": ["the", "of", "and", "to", "in", "is"], "bb": ["der", "die", "und", "zu", "mit", "ist"]}


def _text(rng: random.Random, lang: str, n: int) -> str:
    rare = lambda: "".join(rng.choice("abcdefghijklmnoprst") for _ in range(rng.randint(3, 8)))
    return " ".join(rng.choice(COMMON[lang]) if rng.random() < 0.45 else rare() for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    plain = [(_text(rng, lang, rng.randint(150, 400)), lang) for lang in COMMON for _ in range(60)]
    half = _text(rng, "aa", 40)
    odd = [
        (None, "aa"), ("", "aa"), (" \n\t ", None), ("word", "aa"), ("a\nb\na\n\n \n \na", "aa"), (half + " " + half, "aa"),
        ("one two three four five six seven eight " * 3, "aa"), ("ab " * 40, None), ("é ß 𝄞x #|<", "aa"),
        (" ".join(f"{_text(rng, 'aa', 1)}$$$" for _ in range(300)), "aa"),  # marks after every word
        (" ".join(_text(rng, "aa", 1)[::-1] + "q" for _ in range(300)), "aa"),  # no common words
        (_text(rng, "bb", 300), None), (_text(rng, "aa", 300), "rare"), (_text(rng, "aa", 200_000), "aa"),
    ]
    return [*plain, *odd, plain[0], plain[0]]


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark, rows, monkeypatch):
    monkeypatch.setattr(text_rules, "LEAST_SHARE", 0.05)
    monkeypatch.setattr(text_rules, "COMMON", 6)
    table = spark.createDataFrame([(i, t, lang, "clash", "old") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    references = text_rules.language_references(table)
    assert {r["lang"]: set(r["words"]) for r in references} == {lang: set(words) for lang, words in COMMON.items()}
    got = {r.doc_id: r.rules for r in text_rules.check(table, references).collect()}
    assert len(got) == len(rows)
    for i, (text, _) in enumerate(rows):
        n_words, *_, repeated = counts(text)
        assert tuple(got[i])[:5] == counts(text), text and text[:80]
        assert got[i].base_failed == (n_words < 20 or 100 * repeated > 30 * n_words)
        assert not (got[i].base_failed and got[i].kept)
    first_odd = len(rows) - 16
    assert all(got[i].kept for i in range(first_odd))
    marks, uncommon, unnamed, rare = (got[first_odd + k] for k in (9, 10, 11, 12))
    assert not marks.kept and not marks.base_failed and marks.class_distance > text_rules.MAX_CLASS_DISTANCE
    assert not uncommon.kept and not uncommon.base_failed and uncommon.word_distance > text_rules.MAX_WORD_DISTANCE
    assert unnamed.kept and rare.kept and rare.class_distance is None


def test_distance(spark):
    p, q = np.array([0.5, 0.5, 0.0]), np.array([0.25, 0.25, 0.5])
    half = lambda a, b: sum(x * np.log2(2 * x / (x + y)) for x, y in zip(a, b) if x)
    columns = [F.array(*map(F.lit, map(float, x))) for x in (p, q)]
    found = spark.range(1).select(text_rules.distance(*columns), text_rules.distance(columns[0], columns[0])).first()
    assert found[0] == pytest.approx(np.sqrt((half(p, q) + half(q, p)) / 2)) and found[1] == 0


def test_no_documents(spark):
    table = spark.createDataFrame([], SCHEMA)
    references = text_rules.language_references(table)
    assert references == [] and text_rules.check(table, references).count() == 0
    alone = spark.createDataFrame([(1, "some words " * 2 + " ".join(map(str, range(30))), "aa", "", "")], SCHEMA)
    assert text_rules.check(alone, references).first().rules.kept
