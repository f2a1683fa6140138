"""Approximate aggregates within their stated error, and the fraud model's held-out quality."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerflow import jobs


def _rank_ok(values, q, p, tol):
    """q is a value of ``values`` whose rank is within ``tol * n`` of position p(n-1).

    A value of the group sits at a whole rank, so for groups under 100 rows the
    bound is one rank: no value of a three-row group lies within 0.03 of 0.5.
    """
    n = len(values)
    target = p * (n - 1)
    ranks = [i for i, v in enumerate(values) if v == q]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(tol * n, 1.0) + 1e-9


def test_box_stats_approx_quartiles(spark, medium_dir):
    gold = jobs.stored_gold(spark, medium_dir)
    got = jobs.amount_box_stats_approx(spark, medium_dir).collect()
    exact = {(r[0], r[1]): r for r in jobs.amount_box_stats(spark, medium_dir).collect()}
    for r in got:
        values = sorted(
            float(x[0])
            for x in gold.where(
                (F.col("banco_origem_nome") == r["banco_origem_nome"]) & F.col("fraude").eqNullSafe(r["fraude"]) & F.col("valor").isNotNull()
            ).select("valor").collect()
        )
        assert r["n"] == len(values) == exact[(r[0], r[1])]["n"]
        for name, p in (("q1", 0.25), ("mediana", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, r[name], p, 0.01)
        lo = r["q1"] - 1.5 * (r["q3"] - r["q1"])
        hi = r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r["bigode_inferior"] == min(v for v in values if v >= lo)
        assert r["bigode_superior"] == max(v for v in values if v <= hi)
        assert r["outliers"] == sum(1 for v in values if v < lo or v > hi)


def test_deciles_approx(spark, medium_dir):
    gold = jobs.stored_gold(spark, medium_dir)
    per_state = {}
    for r in gold.where(F.col("estado").isNotNull() & F.col("valor").isNotNull()).select("estado", "valor").collect():
        per_state.setdefault(r[0], []).append(float(r[1]))
    got = jobs.amount_deciles_by_state_approx(spark, medium_dir).collect()
    assert len(got) == 9 * len(per_state)
    for r in got:
        assert _rank_ok(sorted(per_state[r["estado"]]), r["valor"], r["decil"] / 10, 0.01)


def test_distinct_customers_within_five_percent(spark, medium_dir):
    silver = jobs.stored_silver(spark, medium_dir)
    exact = dict(
        silver.where(F.col("data_transacao").isNotNull())
        .groupBy(F.to_date("data_transacao"))
        .agg(F.count_distinct("id_cliente"))
        .collect()
    )
    got = dict(jobs.distinct_customers_per_day_approx(spark, medium_dir).collect())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters(spark, medium_dir):
    silver = jobs.stored_silver(spark, medium_dir)
    total = silver.count()
    exact = dict(silver.groupBy("id_cliente").count().collect())
    got = dict(jobs.heavy_hitter_customers_approx(spark, medium_dir).collect())
    for c, n in exact.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.009 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.001 * total


def test_credit_score_depends_only_on_seed_and_customer(spark, small_dir):
    a = dict(jobs.customer_credit_score(spark, small_dir).collect())
    b = dict(jobs.customer_credit_score(spark, small_dir).repartition(5).collect())
    assert a == b and all(300 <= v <= 850 for v in a.values())
    assert dict(jobs.customer_credit_score(spark, small_dir, seed=7).collect()) != a


def test_classifier_ranks_held_out_rows(spark, medium_dir):
    summary = jobs.train_fraud_classifier(spark, medium_dir).first()
    n = spark.read.parquet(f"{medium_dir}/fraude_cartao.parquet").count()
    assert summary["n_teste"] == n // 5 and summary["n_treino"] == n - n // 5
    assert summary["auc_teste"] >= 0.90
    scored = jobs.score_fraud_rows(spark, medium_dir)
    assert scored.count() == summary["n_teste"]
    assert scored.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0
    assert scored.where(F.col("linha") % 5 != 0).count() == 0
    rows = [(r["prob"], r["classe"]) for r in scored.collect()]
    pos = [p for p, c in rows if c == 1]
    neg = [p for p, c in rows if c == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert math.isclose(wins / (len(pos) * len(neg)), summary["auc_teste"], abs_tol=1e-6)
