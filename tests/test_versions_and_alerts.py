"""Alerts, version comparison, erasure, export and dashboard on small made-up rows and stored layers."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs, schemas
from ledgerflow.plans import alerts, dashboard, erasure, exports
from ledgerflow.plans.files import files_per_day
from ledgerflow.plans.medallion import DailyRun, Sources
from ledgerflow.sources.store import LayerStore


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_impossible_travel_equals_brute_force(spark):
    rng = random.Random(8)
    start = dt.datetime(2026, 11, 1, 0, 30)
    places = [(-23.5, -46.6), (-22.9, -43.2), (51.5, 0.0), (-23.5, -46.6)]
    rows = []
    for i in range(1500):  # one customer has most rows; many share a second
        moment = start + dt.timedelta(minutes=rng.randrange(0, 12_000, 7))
        rows.append((f"t{i:04}", "heavy" if i % 3 else f"c{i % 40}", moment.isoformat() + ".123", *map(float, rng.choice(places))))
    wrong = [("x1", "heavy", "2026-11-01", 0.0, 0.0), ("x2", "heavy", None, 0.0, 0.0), ("x3", "heavy", start.isoformat(), 91.0, 0.0), ("x4", "heavy", start.isoformat(), None, None)]
    edge = [("e1", "edge", "2026-11-01T10:00:00", 10.0, 180.0), ("e2", "edge", "2026-11-01T10:00:00", 10.0, -180.0), ("e3", "edge", "2026-11-05T10:00:00", 90.0, 5.0), ("e4", "edge", "2026-11-05T10:00:00", 90.0, 80.0)]
    table = spark.createDataFrame([*rows, *wrong, *edge], "id_transacao string, id_cliente string, datahora string, latitude double, longitude double")
    got = {r.id_transacao: (r.id_anterior, r.segundos, round(r.km, 6)) for r in alerts.impossible_travel(table).collect()}
    want, last = {}, {}
    for i, c, when, lat, lon in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if c in last:
            before, then, place = last[c]
            seconds = int((dt.datetime.fromisoformat(when) - dt.datetime.fromisoformat(then)).total_seconds())
            if _km(place, (lat, lon)) > seconds / 4:
                want[i] = (before, seconds, round(_km(place, (lat, lon)), 6))
        last[c] = (i, when, (lat, lon))
    assert got == want and len(want) > 100


def test_erased_customers_leave_no_trace(spark, small_dir, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    gold = DailyRun(spark, Sources.in_folder(small_dir), store).run()
    raw = jobs.read_transactions(spark, small_dir)
    asked = erasure.busiest_customer(raw).unionAll(spark.createDataFrame([("unknown",), (None,)], "id_cliente string"))
    customer = asked.first()[0]
    want = sorted(map(repr, gold.where(F.col("id_cliente") != customer).collect()))
    ids = {r[0] for r in raw.where(F.col("id_cliente") == customer).select("id_transacao").collect()}
    assert erasure.erase_customers(store, asked) == []
    assert sorted(map(repr, store.read("gold", schemas.GOLD).collect())) == want
    for layer in ["bronze", "silver", "gold", "dedup", "quarentena"]:
        every_file = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/{layer}")
        assert every_file.count() > 0 and not ids & {r[0] for r in every_file.select("id_transacao").collect()}, layer
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names)
    before = files()
    erasure.erase_customers(store, asked)
    assert files() == before


def test_versions_of_other_processes_are_reported_not_deleted(spark, tmp_path):
    LayerStore(spark, str(tmp_path)).write(spark.createDataFrame([("a",), ("b",)], "id_cliente string"), "silver")
    left = erasure.erase_customers(LayerStore(spark, str(tmp_path)), spark.createDataFrame([("a",)], "id_cliente string"))
    assert len(left) == 1 and os.path.exists(left[0].removeprefix("file:"))


def test_one_customer_never_makes_a_profile_common(spark):
    row = lambda customer, gender, age, state, n=1: [(customer, gender, age, state, None, "PIX", "A", "B", None, None)] * n
    rows = row("only", "F", 31, "SP", 50) + [r for i in range(5) for r in row(f"c{i}", None, 30 + i, "RJ")] + [r for i in range(5) for r in row(f"d{i}", "M", -1, None, 2)]
    table = spark.createDataFrame(rows, "id_cliente string, genero string, idade int, estado string, data_part date, tipo string, banco_origem_nome string, banco_destino_nome string, valor decimal(12,2), fraude bigint")
    got = sorted(map(repr, (tuple(r)[:3] for r in exports.anonymous_export(table).collect())))
    assert got == sorted(map(repr, [(None, "30-39", "RJ")] * 5 + [("M", None, None)] * 10))


@pytest.mark.parametrize("layout", ["stored", "one file", "flat", "missing"])
def test_dashboard_repeats_every_report(spark, small_dir, tmp_path, layout):
    gold, path = jobs.stored_gold(spark, small_dir), None
    if layout != "stored":
        path = str(tmp_path / "gold")
        if layout != "missing":
            gold.coalesce(1 if layout == "one file" else 3).write.parquet(path)
        if layout == "one file":
            path = next(str(p) for p in (tmp_path / "gold").iterdir() if p.name.startswith("part-"))
    got = {tuple(r)[:4]: r.valor for r in jobs.dashboard_from_gold_folder(spark, small_dir, path).collect()}
    want = {}
    for report, keys in dashboard.PANELS.items() if layout != "missing" else []:
        for r in report(gold).collect():
            names = [None if r[k] is None else str(r[k]) for k in keys] + [None] * (2 - len(keys))
            want |= {(report.__name__, *names, c): None if r[c] is None else float(r[c]) for c in r.asDict() if c not in keys and not isinstance(r[c], str)}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_files_per_day_match_the_folder(spark, small_dir, tmp_path):
    gold = jobs.stored_gold(spark, small_dir)
    for half in ("idade < 50", "idade >= 50 or idade is null"):
        gold.where(half).write.mode("append").partitionBy("data_part").parquet(str(tmp_path / "gold"))
    listed = {d.name.split("=")[1]: sum(f.name.startswith("part-") for f in d.iterdir()) for d in (tmp_path / "gold").iterdir() if d.is_dir()}
    got = files_per_day(spark, str(tmp_path / "gold")).collect()
    assert {"__HIVE_DEFAULT_PARTITION__" if r.data_part is None else str(r.data_part): r.arquivos for r in got} == listed
    assert sum(r.linhas for r in got) == gold.count()
