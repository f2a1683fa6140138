"""Every job with reference SQL is compared, as a multiset of rows, with DuckDB
running that SQL over the same tables: the small tables and the odd ones."""

from __future__ import annotations

import pytest

from ledgerflow import jobs
from ledgerflow.plans import oracle

from .compare import diff, duckdb_for, rows_of_duckdb, rows_of_spark

NAMES = sorted(oracle.queries())
ORDERED = {"frauds_by_state", "top_fraud_banks", "transactions_by_hour", "avg_amount_by_state", "payment_type_counts", "fraud_rate_by_hour"}


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duckdb_for(small_dir)), "odd": (odd_dir, duckdb_for(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, connections, which, name):
    data_dir, con = connections[which]
    columns, expected = rows_of_duckdb(con, oracle.queries()[name])
    df = getattr(jobs, name)(spark, data_dir)
    assert sorted(df.columns) == sorted(columns)
    got = rows_of_spark(df.select(*columns))
    assert diff(got, expected) == []
    if name in ORDERED:
        assert got == expected
