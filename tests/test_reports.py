"""Reports on small Gold-shaped rows built here, with nulls and ties."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.plans import reports
from ledgerflow.plans.layers import is_valid


def gold_rows(spark, rows):
    """Gold rows from partial dicts; other columns are null."""
    full = [tuple(r.get(f.name) for f in schemas.GOLD.fields) for r in rows]
    return spark.createDataFrame(full, schemas.GOLD)


def test_headline_counts_labelled_rows_only(spark):
    gold = gold_rows(spark, [{"fraude": 1}, {"fraude": 0}, {"fraude": None}])
    r = reports.report_headline(gold).first()
    assert (r["total_transacoes"], r["total_fraudes"], r["taxa_fraude"], r["taxa_fraude_texto"]) == (3, 1, 50.0, "50.00%")
    r = reports.report_headline(gold_rows(spark, [{"fraude": None}, {"fraude": None}])).first()
    assert (r["total_fraudes"], r["taxa_fraude"], r["taxa_fraude_texto"]) == (0, None, None)


def test_box_statistics_of_one_to_four(spark):
    rows = [{"banco_origem_nome": "Bradesco", "fraude": None, "valor": Decimal(v)} for v in ("1.00", "2.00", "3.00", "4.00")]
    rows.append({"banco_origem_nome": "Bradesco", "fraude": None, "valor": None})
    r = reports.amount_box_stats(gold_rows(spark, rows)).first()
    assert (r["n"], r["q1"], r["mediana"], r["q3"]) == (4, 1.75, 2.5, 3.25)
    assert (r["bigode_inferior"], r["bigode_superior"], r["outliers"]) == (1.0, 4.0, 0)


def test_box_statistics_count_outliers(spark):
    values = ["10.00"] * 8 + ["11.00"] * 8 + ["500.00", "-300.00"]
    rows = [{"banco_origem_nome": "Santander", "fraude": 1, "valor": Decimal(v)} for v in values]
    r = reports.amount_box_stats(gold_rows(spark, rows)).first()
    assert r["outliers"] == 2 and r["bigode_inferior"] == 10.0 and r["bigode_superior"] == 11.0


def test_amount_rule_keeps_only_positive(spark):
    df = spark.createDataFrame([(0.01,), (0.0,), (-1.0,), (None,)], "valor float").withColumn("cpf", F.lit("123.456.789-00"))
    assert [r["valor"] for r in df.where(is_valid()).collect()] == [0.009999999776482582]


def test_top_banks_break_ties_by_name(spark):
    rows = [{"banco_origem_nome": b, "fraude": 1} for b in ["Bradesco"] * 3 + ["Banco do Brasil"] * 3 + ["Santander"] * 2]
    rows += [{"banco_origem_nome": None, "fraude": 1}] * 5 + [{"banco_origem_nome": "Itaú Unibanco", "fraude": 0}] * 9
    got = [tuple(r) for r in reports.top_fraud_banks(gold_rows(spark, rows), 2).collect()]
    assert got == [("Banco do Brasil", 3), ("Bradesco", 3)]
    assert [r[0] for r in reports.top_fraud_banks(gold_rows(spark, rows)).collect()] == ["Banco do Brasil", "Bradesco", "Santander"]


def test_date_range_is_inclusive_and_skips_null_days(spark):
    days = [dt.date(2026, 11, 9), dt.date(2026, 11, 10), dt.date(2026, 11, 16), dt.date(2026, 11, 17), None]
    gold = gold_rows(spark, [{"data_part": d, "valor": Decimal("1.50"), "fraude": 1} for d in days])
    got = {r["data_part"] for r in reports.gold_date_range_report(gold, "2026-11-10", "2026-11-16").collect()}
    assert got == {dt.date(2026, 11, 10), dt.date(2026, 11, 16)}


def test_geo_points_without_coordinates(spark):
    gold = gold_rows(spark, [{"id_transacao": "a", "latitude": 1.0, "longitude": None}, {"id_transacao": "b", "latitude": 1.0, "longitude": 2.0}])
    assert [tuple(r) for r in reports.geo_points(gold).collect()] == [("b", 1.0, 2.0)]
    empty = reports.geo_points(gold.drop("latitude"))
    assert empty.count() == 0 and empty.columns == ["id_transacao", "latitude", "longitude"]


def test_payment_types_normalised_across_unicode_forms(spark):
    nfd = unicodedata.normalize("NFD", "Cartão")
    assert nfd != "Cartão"
    rows = [{"tipo": t, "fraude": f} for t, f in [("PIX", 1), (" pix", 0), (nfd, 1), ("CARTÃO", None), ("Boleto", 0), (None, 0)]]
    got = {r["tipo"]: (r["qtd"], r["rotuladas"], r["fraudes"]) for r in reports.fraud_rate_by_payment_type(gold_rows(spark, rows)).collect()}
    assert got == {"PIX": (2, 2, 1), "Cartão": (2, 1, 1), "Outro": (1, 1, 0), None: (1, 1, 0)}


def test_rollup_levels_add_up(spark):
    rows = [{"estado": "SP", "cidade": "A", "fraude": 1}, {"estado": "SP", "cidade": "B", "fraude": 0}, {"estado": "RJ", "cidade": "A", "fraude": 1}]
    got = {(r["nivel"], r["estado"], r["cidade"]): (r["qtd"], r["fraudes"]) for r in reports.fraud_by_state_city_rollup(gold_rows(spark, rows)).collect()}
    assert got == {
        ("cidade", "SP", "A"): (1, 1),
        ("cidade", "SP", "B"): (1, 0),
        ("cidade", "RJ", "A"): (1, 1),
        ("estado", "SP", None): (2, 1),
        ("estado", "RJ", None): (1, 1),
        ("total", None, None): (3, 2),
    }


def test_box_stats_of_written_out_amounts(spark):
    """Ranks that fall between ranges of amounts, ties, single values, null labels and amounts."""
    from decimal import Decimal

    from ledgerflow.plans.reports import amount_box_stats

    amounts = {("A", 0): ["1", "2", "3", "4"], ("A", None): ["7.50"], ("B", 1): ["10", "10", "250", "9999.99"], ("B", 0): [None]}
    rows = [(bank, label, v and Decimal(v)) for (bank, label), values in amounts.items() for v in values]
    gold = spark.createDataFrame(rows, "banco_origem_nome string, fraude bigint, valor decimal(12,2)")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in amount_box_stats(gold).collect()}
    assert got == {
        ("A", 0): (4, 1.75, 2.5, 3.25, 1.0, 4.0, 0),
        ("A", None): (1, 7.5, 7.5, 7.5, 7.5, 7.5, 0),
        ("B", 1): (4, 10.0, 130.0, pytest.approx(2687.4975), 10.0, 250.0, 1),
    }


def test_frequent_values_are_those_of_a_full_count(spark):
    from ledgerflow.operators.frequent import frequent_values

    values = ["a"] * 300 + [None] * 100 + ["b"] * 99 + [f"c{i}" for i in range(501)]
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(5)
    assert dict(frequent_values(df, "k", 0.1).collect()) == {"a": 300, None: 100}
    assert frequent_values(df.limit(0), "k", 0.1).count() == 0
