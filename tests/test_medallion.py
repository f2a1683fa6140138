"""The daily run: stored layers, resume after a stop, the counter added once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs, schemas
from ledgerflow.plans import counter
from ledgerflow.plans.medallion import DailyRun, Sources, StageStopped
from ledgerflow.sources.store import LayerStore
from ledgerflow.sources.tables import read_transactions


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.fixture(scope="module")
def uninterrupted(spark, small_dir, tmp_path_factory):
    store = LayerStore(spark, str(tmp_path_factory.mktemp("full")))
    gold = DailyRun(spark, Sources.in_folder(small_dir), store).run()
    return _rows(gold), dict(counter.totals(counter.read_ledger(store)).collect()), gold.count()


@pytest.mark.parametrize("stop_after", ["bronze", "silver", "counter"])
def test_restart_gives_one_uninterrupted_run(spark, small_dir, tmp_path, uninterrupted, stop_after):
    gold_rows, totals, n = uninterrupted
    store = LayerStore(spark, str(tmp_path))
    with pytest.raises(StageStopped):
        DailyRun(spark, Sources.in_folder(small_dir), store).run(stop_after=stop_after)
    again = DailyRun(spark, Sources.in_folder(small_dir), store).run()
    assert _rows(again) == gold_rows
    assert dict(counter.totals(counter.read_ledger(store)).collect()) == totals
    assert totals["2026-12-02"] >= n


def test_a_partial_version_is_never_read(spark, small_dir, tmp_path):
    # A half-written version folder, made up for the test.
    store = LayerStore(spark, str(tmp_path))
    df = spark.createDataFrame([(1,)], "a int")
    store.write(df, "t")
    os.makedirs(f"{tmp_path}/t/v000002")
    with open(f"{tmp_path}/t/v000002/part-0.parquet", "wb") as f:
        f.write(b"half written")
    assert [r[0] for r in store.read("t").collect()] == [1]


def test_missing_transactions_fail_the_run(spark, small_dir, tmp_path):
    sources = Sources.in_folder(small_dir)
    sources.transactions = f"{tmp_path}/none.parquet"
    with pytest.raises(FileNotFoundError):
        DailyRun(spark, sources, LayerStore(spark, str(tmp_path / "s"))).run()


def test_missing_sides_give_typed_nulls(spark, small_dir):
    df = jobs.enrich_missing_side(spark, small_dir)
    assert dict(df.dtypes) == {"id_transacao": "string", "fraude": "bigint", "emprestimo": "string"}
    assert df.where(F.col("fraude").isNotNull() | F.col("emprestimo").isNotNull()).count() == 0
    assert df.count() == jobs.stored_silver(spark, small_dir).count()


def test_gold_layout_and_mask(spark, small_dir):
    gold = jobs.stored_gold(spark, small_dir)
    silver = jobs.stored_silver(spark, small_dir)
    assert gold.schema == schemas.GOLD
    joined = gold.alias("g").join(silver.alias("s"), "id_transacao")
    assert joined.count() == silver.count() == gold.count()
    broken = joined.where(
        (F.substring("g.cpf", 1, 3) != F.substring("s.cpf", 1, 3))
        | ((F.length("s.cpf") >= 11) & (F.substring("g.cpf", -2, 2) != F.substring("s.cpf", -2, 2)))
    )
    assert broken.count() == 0


def test_incremental_merge_equals_replay_and_is_idempotent(spark, small_dir):
    from ledgerflow.plans import incremental
    from ledgerflow.sources.tables import read_transactions

    raw = read_transactions(spark, small_dir)
    loads = [r[0] for r in raw.select("timestamp_carga").distinct().orderBy("timestamp_carga").collect()]
    stored = spark.createDataFrame([], raw.schema)
    for load in loads[:6]:
        stored = incremental.merge_load(stored, raw.where(F.col("timestamp_carga") == load))
    replayed = incremental.replay(raw.where(F.col("timestamp_carga") <= loads[5]))
    assert _rows(stored) == _rows(replayed)
    again = incremental.merge_load(stored, raw.where(F.col("timestamp_carga") == loads[5]))
    assert _rows(again) == _rows(stored)


def test_incremental_table_merges_loads_as_deltas(spark, small_dir, tmp_path):
    from ledgerflow.plans import incremental
    from ledgerflow.sources.tables import read_transactions

    raw = read_transactions(spark, small_dir)
    stamps = [r[0] for r in raw.select("timestamp_carga").distinct().orderBy("timestamp_carga").collect()]
    table = incremental.IncrementalTable(LayerStore(spark, str(tmp_path)))
    table.backfill(raw.where(F.col("timestamp_carga") <= stamps[9]))
    for stamp in stamps[10:14]:
        table.merge(raw.where(F.col("timestamp_carga") == stamp), stamp)
    table.merge(raw.where(F.col("timestamp_carga") == stamps[13]), stamps[13])
    expected = _rows(incremental.replay(raw.where(F.col("timestamp_carga") <= stamps[13])))
    assert _rows(table.current()) == expected
    table.compact()
    assert _rows(table.current()) == expected
    table.merge(raw.where(F.col("timestamp_carga") == stamps[14]), stamps[14])
    assert _rows(table.current()) == _rows(incremental.replay(raw.where(F.col("timestamp_carga") <= stamps[14])))


def test_loads_merged_side_by_side_equal_loads_merged_one_by_one(spark, tmp_path):
    from datetime import datetime

    from ledgerflow import schemas
    from ledgerflow.plans import incremental

    # Made-up rows: id "a" comes in every load, "b" only in the first one, twice.
    columns = schemas.RAW_TRANSACTIONS.names
    row = lambda day, key, amount: tuple(
        {"id_transacao": key, "valor": amount, "timestamp_carga": datetime(2026, 11, day, 2)}.get(c) for c in columns
    )
    days = {
        day: spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS)
        for day, rows in {1: [row(1, "a", 1.0), row(1, "b", 7.0), row(1, "b", 5.0)], 2: [row(2, "a", 2.0)], 3: [row(3, "a", 3.0)]}.items()
    }
    together, single = (incremental.IncrementalTable(LayerStore(spark, str(tmp_path / name))) for name in ["together", "single"])
    together.merge_all({datetime(2026, 11, day, 2): load for day, load in days.items()})
    for day in [2, 1, 3, 1]:
        single.merge(days[day], datetime(2026, 11, day, 2))
    for table in [together, single]:
        assert {(r["id_transacao"], r["valor"]) for r in table.current().collect()} == {("a", 3.0), ("b", 5.0)}


def test_each_missing_side_warns_once(spark, small_dir, tmp_path, caplog):
    import logging

    sources = Sources.in_folder(small_dir)
    sources.fraud = f"{tmp_path}/none/fraude_cartao.parquet"
    sources.marketing = f"{tmp_path}/none/marketing_bancario.parquet"
    run = DailyRun(spark, sources, LayerStore(spark, str(tmp_path / "s")))
    with caplog.at_level(logging.WARNING, logger="ledgerflow.plans.medallion"):
        for stage in ["ingest_fraud", "ingest_marketing", "silver"]:
            getattr(run, f"_stage_{stage}")()
    warnings = [r.getMessage() for r in caplog.records if r.levelno == logging.WARNING]
    assert len(warnings) == 2
    assert any("fraude_cartao" in w for w in warnings) and any("marketing_bancario" in w for w in warnings)


def test_jobs_accept_an_empty_landing(spark, small_dir, tmp_path):
    import shutil

    folder = tmp_path / "vazio"
    folder.mkdir()
    for name in ["municipios", "fraude_cartao", "marketing_bancario", "contador_incrementos", "linhas_csv"]:
        shutil.copy(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    spark.createDataFrame([], schemas.RAW_TRANSACTIONS).coalesce(1).write.parquet(str(folder / "transacoes.parquet"))
    d = str(folder)
    assert jobs.incremental_silver_upsert(spark, d).count() == 0
    assert jobs.daily_medallion_run(spark, d).count() == 0
    assert jobs.report_headline(spark, d).first()["total_transacoes"] == 0
    assert jobs.top_fraud_banks(spark, d).count() == 0


def test_late_load_is_merged_after_the_base(spark, small_dir, tmp_path):
    from ledgerflow.plans import incremental

    raw = read_transactions(spark, small_dir)
    stamps = sorted(r[0] for r in raw.select("timestamp_carga").distinct().collect())
    late, later = raw.where(F.col("timestamp_carga") == stamps[2]), raw.where(F.col("timestamp_carga") == stamps[5])
    table = incremental.IncrementalTable(LayerStore(spark, str(tmp_path)))
    table.backfill(later)
    table.merge(late, stamps[2])
    ids = lambda df: {r[0] for r in df.select("id_transacao").collect()}
    assert ids(table.current()) == ids(late) | ids(later)
    table.compact()
    assert ids(table.current()) == ids(late) | ids(later)


def test_second_run_without_fraud_file_uses_no_older_labels(spark, small_dir, tmp_path):
    import dataclasses

    store = LayerStore(spark, str(tmp_path / "store"))
    broken = tmp_path / "fraude.parquet"
    broken.write_bytes(b"not a Parquet file, made up for this test")
    full = Sources.in_folder(small_dir)
    labelled = lambda sources: DailyRun(spark, sources, store).run().where("fraude is not null").count()
    assert labelled(full) > 0
    assert labelled(dataclasses.replace(full, fraud=str(tmp_path / "missing.parquet"))) == 0
    assert labelled(dataclasses.replace(full, fraud=str(broken))) == 0


def test_runs_replace_layers_and_each_adds_to_the_counter(spark, small_dir, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    day = lambda: dict(counter.totals(counter.read_ledger(store)).collect())["2026-12-02"]
    first = DailyRun(spark, Sources.in_folder(small_dir), store).run()
    rows, once = _rows(first), day()
    again = DailyRun(spark, Sources.in_folder(small_dir), store).run()
    assert _rows(again) == rows
    assert day() == once + len(rows)


def test_an_unfinished_run_of_another_day_is_not_resumed(spark, small_dir, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    with pytest.raises(StageStopped):
        DailyRun(spark, Sources.in_folder(small_dir), store, as_of="2026-12-01").run(stop_after="bronze")
    today = DailyRun(spark, Sources.in_folder(small_dir), store, as_of="2026-12-02")
    today.run()
    assert {r[0] for r in store.read("marketing").select(F.col(store.read("marketing").columns[-1]).cast("string")).distinct().collect()} == {"2026-12-02"}


def test_damaged_pages_behind_a_whole_footer_cost_only_that_table(spark, small_dir, tmp_path, caplog):
    import dataclasses
    import logging
    import shutil

    damaged = tmp_path / "fraude.parquet"
    shutil.copyfile(f"{small_dir}/fraude_cartao.parquet", damaged)
    size = damaged.stat().st_size
    with open(damaged, "r+b") as f:  # made-up damage to the first half of the pages
        f.seek(100)
        f.write(b"\x00" * (size // 2))
    store = LayerStore(spark, str(tmp_path / "store"))
    full = Sources.in_folder(small_dir)
    first = DailyRun(spark, full, store).run()
    ids, labelled = first.count(), first.where("fraude is not null").count()
    with caplog.at_level(logging.WARNING, logger="ledgerflow.plans.medallion"):
        second = DailyRun(spark, dataclasses.replace(full, fraud=str(damaged)), store).run()
    assert len([r for r in caplog.records if r.levelno == logging.WARNING]) == 1
    assert labelled > 0 and second.where("fraude is not null").count() == 0
    assert second.count() == ids and second.where("emprestimo is not null").count() > 0


def test_damaged_transactions_fail_the_run_and_keep_gold(spark, small_dir, tmp_path):
    import dataclasses

    store = LayerStore(spark, str(tmp_path / "store"))
    full = Sources.in_folder(small_dir)
    before = DailyRun(spark, full, store).run().count()
    broken = tmp_path / "transacoes.parquet"
    broken.write_bytes(b"not a Parquet file, made up for this test")
    with pytest.raises(Exception):
        DailyRun(spark, dataclasses.replace(full, transactions=str(broken)), store).run()
    assert store.read("gold").count() == before
