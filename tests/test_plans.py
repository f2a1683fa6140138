"""Physical plans: filters reach the scan, days are pruned, no Python in the
batch layers, bounded dimensions are broadcast."""

from __future__ import annotations

from ledgerflow import jobs
from ledgerflow.plans import layers


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reads_only_its_days(spark, small_dir):
    plan = plan_of(jobs.gold_date_range_report(spark, small_dir))
    assert "PartitionFilters: [isnotnull(data_part" in plan
    assert "2026-11-10" in plan or "20767" in plan


def test_report_filters_are_pushed_to_the_scan(spark, small_dir):
    plan = plan_of(jobs.top_fraud_banks(spark, small_dir))
    assert "PushedFilters: [IsNotNull(fraude), EqualTo(fraude,1)" in plan
    assert "TakeOrderedAndProject" in plan


def test_silver_runs_without_python(spark, small_dir):
    raw = jobs.read_transactions(spark, small_dir)
    silver = layers.build_silver(raw, jobs.entries(spark, small_dir), jobs.fraud_rows(spark, small_dir), jobs.marketing_rows(spark, small_dir))
    plan = plan_of(silver)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.late_arrivals(spark, small_dir))
    assert "ReadSchema: struct<datahora:string,timestamp_carga:timestamp>" in plan
