"""Features, profile versions, patterns and corrections on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerflow import jobs, schemas
from ledgerflow.plans.corrections import apply_fraud_notices, recover_rejected
from ledgerflow.plans.history import PROFILE, _describe_together, extend_profiles, history_features
from ledgerflow.plans.patterns import fraud_patterns
from ledgerflow.sources.store import LayerStore

DAY1, DAY2, DAY3 = (dt.datetime(2026, 11, d) for d in (1, 2, 3))


def _raw(spark, rows):
    """Landed transactions from dicts; what a row doesn't name is null."""
    schema = schemas.RAW_TRANSACTIONS
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _sorted(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_history_features_equal_brute_force(spark):
    rng, start = random.Random(3), dt.datetime(2026, 11, 1)
    rows = []
    for i in range(900):  # one customer has most rows; many share a second or lie exactly a window apart
        moment = start + dt.timedelta(seconds=1800 * rng.randrange(0, 900))
        amount = rng.choice([1.5, 20.0, 300.25])
        rows.append({"id_transacao": f"t{i:03}", "id_cliente": "heavy" if i % 3 else f"c{i % 9}", "valor": amount, "banco_destino": rng.choice(["001", "033", None]), "datahora": moment.isoformat() + ".9"})
    wrong = [{"id_transacao": "x", "id_cliente": "heavy", "valor": 1.0, "datahora": "2026-13-01T00:00:00"}]
    got = {r.id_transacao: tuple(r)[1:] for r in history_features(_raw(spark, rows + wrong)).collect()}
    assert got.pop("x") == (None,) * 7 and len(got) == 900
    second = lambda r: int((dt.datetime.fromisoformat(r["datahora"][:19]) - start).total_seconds())
    for r in rows:
        before = [(second(r) - second(o), o) for o in rows if o["id_cliente"] == r["id_cliente"] and second(o) < second(r)]
        within = lambda s: [o["valor"] for age, o in before if age <= s]
        since, hour, day, total, week, ratio, new = got[r["id_transacao"]]
        assert since == min((age for age, _ in before), default=None)
        assert (hour, day, week) == tuple(len(within(s)) for s in (3600, 86400, 604800))
        assert float(total) == sum(within(86400))
        assert (ratio is None) == (not week) and (not week or abs(ratio - r["valor"] / (sum(within(604800)) / week)) < 1e-9)
        assert new == (r["banco_destino"] not in {o["banco_destino"] for _, o in before})


def test_history_features_move_rows_once_and_spread_busy_customers(spark, capsys):
    rng = random.Random(5)
    moments = [DAY1 + dt.timedelta(seconds=900 * rng.randrange(0, 400)) for _ in range(300)]
    rows = [{"id_transacao": f"t{i}", "id_cliente": f"c{i % 2 * i % 7}", "valor": 2.5, "banco_destino": rng.choice(["001", None]), "datahora": m.isoformat()} for i, m in enumerate(moments)]
    raw = _raw(spark, rows)
    assert _sorted(history_features(raw)) == _sorted(history_features(raw, rows_together=60)) == _sorted(history_features(raw, rows_together=0))
    capsys.readouterr()
    _describe_together(raw.select("id_transacao", "id_cliente", "banco_destino", F.col("valor").cast("decimal(12,2)").alias("valor"), F.lit(1).cast("bigint").alias("segundo"))).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_profiles_change_load_by_load(spark):
    row = lambda c, load, hour, i="a", **values: {"id_transacao": i, "id_cliente": c, "datahora": f"2026-10-01T{hour}", "timestamp_carga": load, **values}
    rows = [
        row("ana", DAY1, "08", genero="F", idade=30), row("ana", DAY1, "09", profissao="x"), row("ana", DAY1, "09", "b", profissao="y"),
        row("ana", DAY2, "07", idade=30), row("ana", DAY3, "06", idade=31, genero=None),
        row("bia", DAY1, "08"), row("bia", DAY3, "08", idade=40), row("caio", DAY2, "08", idade=50),
    ]
    raw = _raw(spark, rows + rows[:2])
    want = [
        ("ana", 1, "F", 30, None, "y", None, DAY1, DAY3), ("ana", 2, "F", 31, None, "y", None, DAY3, None),
        ("bia", 1, None, None, None, None, None, DAY1, DAY3), ("bia", 2, None, 40, None, None, None, DAY3, None), ("caio", 1, None, 50, None, None, None, DAY2, None),
    ]
    columns = ["id_cliente", "versao", *PROFILE, "valido_de", "valido_ate"]
    assert _sorted(extend_profiles(None, raw).select(columns)) == sorted(map(repr, want))
    history = None
    for load in (DAY1, DAY2, DAY3, DAY3):  # the last load twice
        history = extend_profiles(history, raw.where(F.col("timestamp_carga") == F.lit(load))).checkpoint()
    assert _sorted(history.select(columns)) == sorted(map(repr, want))


def test_patterns_lie_above_the_overall_rate(spark):
    schema = "genero string, escolaridade string, tipo string, clima string, banco_origem_nome string, banco_destino_nome string, estado string, fraude bigint"
    one = lambda gender, kind, fraud, n: [(gender, None, kind, None, None, None, None, fraud)] * n
    rows = one("F", "PIX", 1, 3) + one("F", "TED", 0, 1) + one("M", "PIX", 0, 4) + one(None, "DOC", 1, 1) + one("M", "TED", 0, 1) + one("F", "PIX", None, 50)
    got = [(r.genero, r.tipo, r.rotuladas, r.fraudes, round(r.razao, 6)) for r in fraud_patterns(spark.createDataFrame(rows, schema), 20).collect()]
    assert sorted(got, key=repr) == sorted([("F", None, 4, 3, 1.875), ("F", "PIX", 3, 3, 2.5), (None, "PIX", 7, 3, round(3 / 7 / 0.4, 6))], key=repr)
    assert fraud_patterns(spark.createDataFrame([], schema)).count() == 0


def test_rejected_transactions_come_back(spark):
    row = lambda i, cpf, amount, **more: {"id_transacao": i, "id_cliente": "c", "cpf": cpf, "valor": amount, "timestamp_carga": DAY1, **more}
    rows = [
        row("copy", "123.456.789-01", 0.0), row("copy", "12345678901", 5.0), row("copy", "123.456.789-02", 7.0, tipo="b"), row("copy", "123.456.789-02", 6.0, tipo="a"),
        row("dots", " 123 456.789-01", 5.0), row("dots", "12345678901", 0.0), row("dots", "123.456.789-012", 9.0),
        row("letters", "1234567890a", 5.0), row("short", "1234567890", 5.0), row("free", "12345678901", 0.0), row("none", None, 5.0), row("other", "123.456.789-01", 5.0),
    ]
    rejected = spark.createDataFrame([(i, "valor") for i in ("copy", "dots", "letters", "short", "free", "none")], "id_transacao string, motivo string")
    got = [(r.id_transacao, r.origem, r.cpf, float(r.valor)) for r in recover_rejected(_raw(spark, rows), rejected).collect()]
    assert sorted(got) == [("copy", "copia", "123.456.789-02", 6.0), ("dots", "cpf", "123.456.789-01", 5.0)]


def test_notices_set_flags_once(spark, small_dir, tmp_path):
    gold, store = jobs.stored_gold(spark, small_dir), LayerStore(spark, str(tmp_path))
    store.write(gold, "gold", partition_by=["data_part"])
    one_unlike = lambda flag: gold.where(~F.col("fraude").eqNullSafe(F.lit(flag))).orderBy("id_transacao").first()["id_transacao"]
    first, second = one_unlike(1), one_unlike(0)
    assert first != second
    told = [(first, 0, DAY2), (first, 1, DAY3), (first, 0, DAY1), (second, 1, DAY1), (second, 1, DAY1), (second, 0, DAY2), ("unknown", 1, DAY1), (None, 1, DAY1)]
    notices = spark.createDataFrame(told, "id_transacao string, fraude bigint, recebido_em timestamp")
    flagged = F.when(F.col("id_transacao") == first, 1).when(F.col("id_transacao") == second, 0).otherwise(F.col("fraude"))
    want = _sorted(gold.withColumn("fraude", flagged.cast("bigint")))
    assert apply_fraud_notices(store, notices)
    assert _sorted(store.read("gold", schemas.GOLD)) == want
    version = store.current("gold")
    assert not apply_fraud_notices(store, notices.orderBy(F.desc("recebido_em")))
    assert store.current("gold") == version
