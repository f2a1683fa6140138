"""Large tables stay where they are as far as possible: how often their rows move between tasks."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators.dedup import first_per_key_in_place
from ledgerflow.operators.location import assign_location
from ledgerflow.operators.positional import number_values
from ledgerflow.plans.erasure import erase_customers
from ledgerflow.plans.incremental import IncrementalTable
from ledgerflow.plans.layers import attach_labels
from ledgerflow.sources.store import LayerStore


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_places_are_sent_to_the_rows(spark, capsys):
    entries = spark.createDataFrame([(1, "A", "X"), (2, "B", "Y")], "id long, cidade string, estado string")
    rows = spark.range(100).select(F.col("id").cast("string").alias("id_transacao"))
    located = assign_location(rows, entries)
    assert "BroadcastHashJoin" in _plan(located, capsys) and "SortMergeJoin" not in _plan(located, capsys)
    assert located.where("cidade is not null").count() == 100


def test_only_copies_move_to_be_compared(spark, capsys):
    rows = spark.createDataFrame([("a", 2), ("a", 1), ("b", 5), (None, 4), (None, 3), ("c", None)], "id string, v int")
    kept = first_per_key_in_place(rows, ["id"])
    assert _plan(kept, capsys).count("LeftAnti") == 1 and "LeftSemi" in _plan(kept, capsys)
    assert sorted(map(tuple, kept.collect()), key=str) == [("a", 1), ("b", 5), ("c", None), (None, 3)]


def test_rows_past_the_labels_stay_where_they_are(spark, capsys):
    rows = spark.createDataFrame([("d",), ("b",), (None,), ("c",)], "id_transacao string")
    fraud = spark.createDataFrame([(1, 1), (2, 0)], "row_num long, fraude long")
    loans = spark.createDataFrame([(1, "yes")], "row_num long, emprestimo string")
    labelled = attach_labels(rows, fraud, loans)
    assert "Union" in _plan(labelled, capsys)
    found = {r.id_transacao: (r.fraude, r.emprestimo) for r in labelled.collect()}
    assert found == {None: (1, "yes"), "b": (0, None), "c": (None, None), "d": (None, None)}
    later = attach_labels(rows, fraud, loans, after=2)
    assert "Join" not in _plan(later, capsys) and later.where("fraude is null and emprestimo is null").count() == 4


def test_scanned_rows_are_written_by_day_where_they_are(spark, tmp_path):
    spark.range(0, 1000, 1, 2).select("id", (F.col("id") % 5).alias("dia")).write.parquet(f"{tmp_path}/rows")
    rows, store = spark.read.parquet(f"{tmp_path}/rows"), LayerStore(spark, f"{tmp_path}/store")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    store.write_scanned(rows, "camada", ["dia"])
    assert sorted(map(tuple, store.read("camada").select("id", "dia").collect())) == [(i, i % 5) for i in range(1000)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_erasing_few_customers_moves_no_rows(spark, tmp_path, monkeypatch):
    store, plans = LayerStore(spark, str(tmp_path)), []
    store.write(spark.createDataFrame([("t1", "c1"), ("t2", "c2")], "id_transacao string, id_cliente string"), "silver")
    write = store.write
    monkeypatch.setattr(store, "write", lambda df, *a, **k: (plans.append(df._jdf.queryExecution().toString()), write(df, *a, **k))[1])
    erase_customers(store, spark.createDataFrame([("c1",)], "id_cliente string"))
    assert plans and all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)
    assert [r.id_cliente for r in store.read("silver").collect()] == ["c2"]


def test_a_small_load_leaves_most_of_the_merged_table_in_place(spark, tmp_path, capsys):
    def load(ids, day, amount):
        values = {"id_transacao": None, "valor": amount, "timestamp_carga": dt.datetime(2026, 11, day)}
        row = lambda i: tuple(values.get(c) if c != "id_transacao" else i for c in schemas.RAW_TRANSACTIONS.names)
        return spark.createDataFrame([row(i) for i in ids], schemas.RAW_TRANSACTIONS)

    table = IncrementalTable(LayerStore(spark, str(tmp_path)))
    table.backfill(load([f"t{i}" for i in range(5000)] + [None], 2, 1.0))
    table.merge(load(["t1", "new"], 3, 2.0), dt.datetime(2026, 11, 3))
    table.merge(load(["t2", "old", None], 1, 3.0), dt.datetime(2026, 11, 1))
    found = {r.id_transacao: r.valor for r in table.current().collect()}
    assert "Union" in _plan(table.current(), capsys)
    assert found == {f"t{i}": 1.0 for i in range(5000)} | {None: 1.0, "t1": 2.0, "new": 2.0, "old": 3.0}


def test_rows_with_labels_stay_where_they_are(spark, capsys):
    rows = spark.createDataFrame([(i,) for i in ["e", "d", "b", None, "c", "f"]], "id_transacao string")
    fraud = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, None), (5, 0)], "row_num long, fraude long")
    loans = spark.createDataFrame([(1, "no"), (2, "no"), (3, "yes")], "row_num long, emprestimo string")
    labelled = attach_labels(rows, fraud, loans)
    plan = _plan(labelled, capsys)
    assert "BroadcastHashJoin" in plan and "id_transacao#" in plan and "hashpartitioning(coalesce(id_transacao" not in plan
    expected = {None: (0, "no"), "b": (1, "no"), "c": (0, "yes"), "d": (None, None), "e": (0, None), "f": (None, None)}
    assert {r.id_transacao: (r.fraude, r.emprestimo) for r in labelled.collect()} == expected
    later = {r.id_transacao: (r.fraude, r.emprestimo) for r in attach_labels(rows, fraud, loans, after=2).collect()}
    assert later == {None: (0, "yes"), "b": (None, None), "c": (0, None), "d": (None, None), "e": (None, None), "f": (None, None)}


def test_many_other_labels_are_not_sent(spark, monkeypatch):
    monkeypatch.setattr("ledgerflow.plans.layers.SENT_LABELS", 0)
    rows = spark.createDataFrame([("b",), (None,), ("a",), ("c",)], "id_transacao string")
    fraud = spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "row_num long, fraude long")
    assert {r.id_transacao: r.fraude for r in attach_labels(rows, fraud, None).collect()} == {None: 0, "a": 1, "b": 0, "c": None}


def test_only_groups_with_several_values_carry_their_whole_order(spark, capsys):
    rows = [(2.0, 1.0, 0), (2.0, None, 1), (1.0, 5.0, 0), (1.0, 4.0, 0), (None, 2.0, None), (None, 1.0, 1), (2.0, 0.5, 0)]
    side = spark.createDataFrame(rows, "t double, v double, label long")
    found = number_values(side, ["t", "v", "label"], "label", "valor")
    assert [r.valor for r in found.orderBy("row_num").collect()] == [1, None, 0, 0, 1, 0, 0]
    assert "v#" not in _plan(found, capsys)
