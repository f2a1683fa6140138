"""Operators on small inputs built here, with odd rows: nulls, copies, ties."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.dedup import first_per_key
from ledgerflow.operators.location import assign_location
from ledgerflow.operators.numbering import global_row_number
from ledgerflow.operators.ordering import ascending
from ledgerflow.operators.positional import attach_by_position
from ledgerflow.operators.sessions import sessionize
from ledgerflow.plans.layers import dedup_transactions, is_valid


def test_first_per_key_orders_nulls_last_and_by_code_point(spark):
    rows = [
        ("a", None, 1),
        ("a", "z", 5),
        ("a", "Z", 9),
        ("b", None, None),
        ("b", None, 3),
        ("c", "é", 1),
        ("c", "f", 1),
        (None, "x", 1),
        (None, "w", 2),
    ]
    df = spark.createDataFrame(rows, "k string, s string, n int")
    got = {r["k"]: (r["s"], r["n"]) for r in first_per_key(df, ["k"]).collect()}
    assert got == {"a": ("Z", 9), "b": (None, 3), "c": ("f", 1), None: ("w", 2)}


def test_dedup_runs_before_validation(spark, small_dir):
    # Two copies of one id that differ only in amount: -1 sorts first, survives
    # the dedup, and is then rejected, so the id is lost (made-up rows).
    raw = spark.read.parquet(f"{small_dir}/transacoes.parquet").limit(1)
    one = raw.withColumn("cpf", F.lit("123.456.789-00"))
    two = one.withColumn("valor", F.lit(-1.0).cast("float")).unionByName(one.withColumn("valor", F.lit(10.0).cast("float")))
    deduped = dedup_transactions(two)
    assert [r["valor"] for r in deduped.collect()] == [-1.0]
    assert deduped.where(is_valid()).count() == 0


def _expected_numbers(df, order):
    return df.withColumn("row_num", F.row_number().over(Window.orderBy(*ascending(order, True))))


def test_distributed_numbering_equals_the_plain_window(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        rows.append((rnd.choice(["a", "b", None, "c"]), rnd.choice([None, 1, 2, 3]), f"x{rnd.randint(0, 50)}"))
    rows += [("hot", 1, "same")] * 1200  # a group of copies holding a quarter of the rows
    df = spark.createDataFrame(rows, "k string, n int, s string")
    got = global_row_number(df, ["k"], rows_per_partition=250)
    expected = _expected_numbers(df, ["k", "n", "s"])
    assert got.count() == df.count()
    numbers = [r[0] for r in got.select("row_num").collect()]
    assert sorted(numbers) == list(range(1, df.count() + 1))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, expected.collect())))


def test_distributed_numbering_plan_has_no_single_partition_window(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    got = global_row_number(df, ["k"], rows_per_partition=500)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "Window" not in plan


def test_positional_attach_keeps_left_rows(spark):
    left = spark.createDataFrame([(i, f"t{i}") for i in (1, 2, 3)], "row_num long, id string")
    for side_rows, nulls in ((2, 1), (5, 0), (0, 3)):
        side = spark.createDataFrame([(i + 1, i % 2) for i in range(side_rows)], "row_num long, fraude long")
        out = attach_by_position(left, side if side_rows else None, {"fraude": T.LongType()})
        assert out.count() == 3
        assert out.where(F.col("fraude").isNull()).count() == nulls


def _brute_sessions(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        times = sorted(t for k, t in events if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev < gap:
                n += 1
            else:
                out.append((key, start, prev + gap, n))
                start, n = t, 1
            prev = t
        out.append((key, start, prev + gap, n))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2026, 11, 1)
    gap = dt.timedelta(minutes=30)
    events = []
    for _ in range(1500):
        key = "hot" if rnd.random() < 0.4 else f"c{rnd.randint(0, 30)}"
        events.append((key, base + dt.timedelta(minutes=rnd.randint(0, 3 * 24 * 60))))
    events += [("hot", base + dt.timedelta(minutes=30))] * 3 + [("hot", base)]
    df = spark.createDataFrame([(k, t, t + gap, 1) for k, t in events], "id_cliente string, s timestamp, e timestamp, c long")
    got = sorted(tuple(r) for r in sessionize(df, "id_cliente", bucket_seconds=1800).collect())
    assert got == _brute_sessions(events, gap)


def test_location_pairs_come_from_one_entry(spark):
    entries = spark.createDataFrame(
        [(3, "C", "SP"), (1, "A", "RJ"), (2, "B", "SP"), (4, "A", "MG")], "id bigint, cidade string, estado string"
    )
    tx = spark.createDataFrame([(f"id-{i}",) for i in range(400)], "id_transacao string")
    got = assign_location(tx, entries)
    pairs = {(r["cidade"], r["estado"]) for r in got.collect()}
    assert pairs <= {("C", "SP"), ("A", "RJ"), ("B", "SP"), ("A", "MG")}
    again = {r["id_transacao"]: r["cidade"] for r in assign_location(tx.repartition(7), entries).collect()}
    assert again == {r["id_transacao"]: r["cidade"] for r in got.collect()}
    assert got.count() == 400


def test_silver_is_the_same_with_distributed_numbering(spark, small_dir):
    from ledgerflow import jobs
    from ledgerflow.plans.layers import build_silver

    raw = jobs.read_transactions(spark, small_dir)
    args = (raw, jobs.entries(spark, small_dir), jobs.fraud_rows(spark, small_dir), jobs.marketing_rows(spark, small_dir))
    single = build_silver(*args)
    spread = build_silver(*args, rows_per_partition=120)
    assert sorted(map(repr, map(tuple, spread.collect()))) == sorted(map(repr, map(tuple, single.collect())))


def test_numbering_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.sampled_from(["a", "b", "é", None]), st.one_of(st.none(), st.integers(-3, 3)))

    @settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(row, min_size=1, max_size=120))
    def check(rows):
        df = spark.createDataFrame(rows, "k string, n int")
        got = global_row_number(df, ["k"], rows_per_partition=15)
        expected = _expected_numbers(df, ["k", "n"])
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, expected.collect())))

    check()
