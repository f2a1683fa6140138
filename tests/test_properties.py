"""Properties: results do not depend on how the input is partitioned, and no
taxpayer number reaches Gold unmasked."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.plans.layers import build_gold, build_silver, dedup_transactions


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_dedup_and_silver_ignore_input_partitioning(spark, odd_dir):
    raw = jobs.read_transactions(spark, odd_dir)
    side = (jobs.entries(spark, odd_dir), jobs.fraud_rows(spark, odd_dir), jobs.marketing_rows(spark, odd_dir))
    assert _rows(dedup_transactions(raw.repartition(11))) == _rows(dedup_transactions(raw))
    reshuffled = (side[0].repartition(5), side[1].repartition(7), side[2].repartition(3))
    assert _rows(build_silver(raw.repartition(13), *reshuffled)) == _rows(build_silver(raw, *side))


def test_no_clear_taxpayer_number_in_gold(spark, odd_dir):
    gold = build_gold(jobs.stored_silver(spark, odd_dir))
    masked = r"^.{0,3}\.\*\*\*\.\*\*\*-(.{2})\z"
    assert gold.where(~F.col("cpf").rlike(masked)).count() == 0
    clear = jobs.stored_silver(spark, odd_dir).select("cpf").distinct()
    assert gold.join(clear, "cpf").count() == 0
