"""The whole pipeline over small documents made up for the test, odd ones included."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n))


def _stored(spark, folder, rows, items) -> str:
    docs = [(i, t, "en", source, None if t is None else len(t)) for i, t, source in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    plain = [_words(rng, 120) for _ in range(24)]
    shared, item = _words(rng, 70), _words(rng, 25)
    near = plain[0].split()
    near[60] = "changed"
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(plain)]
    rows += [(100, " ".join(near), "s0"), (101, plain[1], None), (102, plain[2][:300] + shared, "s1"), (103, shared + _words(rng, 90), "s2")]
    rows += [(104, f"{_words(rng, 80)} {item} {_words(rng, 80)}", "s0"), (105, None, "s1"), (106, "", None), (107, "12 34 !", "s2"), rows[5]]
    folder = _stored(spark, tmp_path, rows, [("a", item), ("b", None), ("c", "")])

    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids[name] = {r.doc_id: r.text for r in docs.collect()}
        if name in ("near_copies", "repeats", "decontamination"):
            assert docs.count() == len(ids[name])  # the repeated row is gone
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    clean = set(range(3, 24))
    assert not ids["language"].keys() & {105, 106, 107} and clean <= ids["language"].keys()
    for copies in ({0, 100}, {1, 101}):
        assert len(ids["near_copies"].keys() & copies) == 1
    assert clean | {102, 103, 104} <= ids["near_copies"].keys()
    assert not any(shared in t for t in ids["repeats"].values())
    assert clean | {104} <= ids["decontamination"].keys() and not any(item in t for t in ids["decontamination"].values())
    assert all(ids["decontamination"][i] == plain[i] for i in clean)
    assert ids["mix"].keys() <= ids["decontamination"].keys() and docs.count() > 0


@pytest.mark.parametrize("rows", [[], [(1, None, None), (1, None, None)]])
def test_nothing_to_keep_gives_an_empty_mix(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, _stored(spark, tmp_path, rows, [])).count() == 0
