"""Column functions against literal vectors, including malformed inputs."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.banks import bank_name, normalize_bank_code
from ledgerflow.functions.cpf import contains_cpf_pattern, has_cpf_length, has_cpf_punctuation, is_well_formed_cpf, mask_cpf
from ledgerflow.functions.dates import event_date, event_time, extract_hour, midnight, parse_display_date, parse_iso_date
from ledgerflow.functions.hashing import md5_int60, uniform_int
from ledgerflow.functions.money import percent_text, to_cents


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def apply(spark, fn, values, type_="string"):
    return [r[0] for r in one_column(spark, values, type_).select(fn(F.col("x"))).collect()]


def test_mask_vectors(spark):
    # Taxpayer numbers here are made up for the test.
    values = ["123.456.789-00", "123456789", None, "12345678901", "1234567890", "12", "", "ÁÉÍ.456.789-çã"]
    assert apply(spark, mask_cpf, values) == [
        "123.***.***-00",
        "123.***.***-**",
        "None.***.***-**",
        "123.***.***-01",
        "123.***.***-**",
        "12.***.***-**",
        ".***.***-**",
        "ÁÉÍ.***.***-çã",
    ]


def test_mask_twice_changes_the_null_text(spark):
    once = apply(spark, mask_cpf, [None])[0]
    twice = apply(spark, lambda c: mask_cpf(mask_cpf(c)), [None])[0]
    assert once == "None.***.***-**" and twice == "Non.***.***-**"


def test_cpf_checks(spark):
    # Made-up taxpayer numbers, well and badly formed.
    values = ["123.456.789-00", "abc.def.ghi-jk", "123 456 789-00", "12345678901", " 123.456.789-00 ", "x123.456.789-00", None]
    df = one_column(spark, values).select(
        has_cpf_length(F.col("x")), has_cpf_punctuation(F.col("x")), is_well_formed_cpf(F.col("x")), contains_cpf_pattern(F.col("x"))
    )
    rows = [tuple(r) for r in df.collect()]
    assert rows[0] == (True, True, True, True)
    assert rows[1] == (True, True, False, False)
    assert rows[2] == (True, False, False, False)
    assert rows[3] == (False, False, False, False)
    assert rows[4] == (False, True, False, True)
    assert rows[5] == (False, True, False, True)
    assert rows[6] == (None, None, None, None)


def test_extract_hour(spark):
    values = ["07:05", "7:05", "23:59:59", "25:00", "24:00:00", "", "12h30", None, "7:60", "07:05:61", "12:30\n", " 7:05", "٧:05"]
    assert apply(spark, extract_hour, values) == [7, 7, 23, None, None, None, None, None, None, None, None, None, None]


def test_bank_names_are_exact(spark):
    values = ["001", "237", "104", "341", "033", " 237", "1", "33", "2370", "999", None]
    assert apply(spark, bank_name, values) == [
        "Banco do Brasil",
        "Bradesco",
        "Caixa Econômica Federal",
        "Itaú Unibanco",
        "Santander",
        "Desconhecido",
        "Desconhecido",
        "Desconhecido",
        "Desconhecido",
        "Desconhecido",
        "Desconhecido",
    ]


def test_bank_code_padding(spark):
    df = spark.createDataFrame([(1,), (2370,), (None,)], "x int")
    plain = [r[0] for r in df.select(bank_name(normalize_bank_code(F.col("x")))).collect()]
    padded = [r[0] for r in df.select(bank_name(normalize_bank_code(F.col("x"), pad=True))).collect()]
    assert plain == ["Desconhecido", "Desconhecido", "Desconhecido"]
    assert padded == ["Banco do Brasil", "Desconhecido", "Desconhecido"]


def test_dates(spark):
    assert apply(spark, parse_display_date, ["05/08/2025", "31/02/2025", None, "2025-08-05"]) == [
        dt.date(2025, 8, 5),
        None,
        None,
        None,
    ]
    assert apply(spark, parse_iso_date, ["2026-11-01", "2026-02-30", "2026-1-01", "2026-11-01 ", None]) == [
        dt.date(2026, 11, 1),
        None,
        None,
        None,
        None,
    ]
    assert apply(spark, midnight, ["2026-11-01"]) == [dt.datetime(2026, 11, 1)]


def test_event_time_reads_utc(spark):
    values = ["2026-11-05T16:44:19", "2026-11-05T16:44:19.123456", "2026-11-05 16:44:19", "garbage", "2026-13-01T00:00:00"]
    assert apply(spark, event_time, values) == [
        dt.datetime(2026, 11, 5, 16, 44, 19),
        dt.datetime(2026, 11, 5, 16, 44, 19),
        None,
        None,
        None,
    ]
    assert apply(spark, event_date, values[:2]) == [dt.date(2026, 11, 5)] * 2


def test_money(spark):
    assert apply(spark, to_cents, [9999.99, -1.5, None, 0.01], "float") == [
        Decimal("9999.99"),
        Decimal("-1.50"),
        None,
        Decimal("0.01"),
    ]
    assert apply(spark, percent_text, [3.9302325, 4.0, 0.005, None, 100.0], "double") == [
        "3.93%",
        "4.00%",
        "0.01%",
        None,
        "100.00%",
    ]


def test_hash_is_repeatable_and_matches_md5(spark):
    import hashlib

    got = apply(spark, lambda c: md5_int60("geo", c), ["abc", "x"])
    want = [int(hashlib.md5(f"geo:{v}".encode()).hexdigest()[:15], 16) for v in ["abc", "x"]]
    assert got == want
    scores = apply(spark, lambda c: uniform_int("s", c, 300, 850), [str(i) for i in range(2000)])
    assert min(scores) >= 300 and max(scores) <= 850
    assert len(set(scores)) > 400


NFD_CARD = unicodedata.normalize("NFD", "Cartão")


@pytest.mark.parametrize(
    "value, expected",
    [
        ("PIX", "PIX"), (" pix ", "PIX"), ("Pix", "PIX"), ("CARTÃO", "Cartão"), ("Cartão", "Cartão"),
        ("cartão", "Cartão"), (NFD_CARD, "Cartão"), (" " + NFD_CARD.upper() + "\t", "Cartão"),
        ("ted", "TED"), ("Doc", "DOC"), ("boleto", "Outro"), (None, None),
    ],
)
def test_payment_type_normalisation(spark, value, expected):
    from ledgerflow.plans.reports import _canonical_payment_type

    got = one_column(spark, [value]).select(_canonical_payment_type(F.col("x"))).first()[0]
    assert got == expected
