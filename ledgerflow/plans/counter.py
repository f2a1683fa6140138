"""The daily counter: a running total of transactions per day.

It is stored as a ledger of increments ``(dia, qtd, origem)``, where ``origem``
names what contributed the increment (a log entry id or a run id).  Totals are
the sum per day.  Merging skips origins already present, so a re-applied log
entry or a restarted run adds only once, and each new ledger is published as a
new version, so a reader never sees a half-merged counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.sources.store import LayerStore

LEDGER_SCHEMA = "dia string, qtd bigint, origem string"
LAYER = "contador"


def log_increments(log_entries: DataFrame) -> DataFrame:
    """Log entries as increments, once per ``id_registro`` (retried writes repeat the
    whole row); a null count adds 0."""
    once = log_entries.dropDuplicates(["id_registro"])
    return once.select(
        F.col("dia"),
        F.coalesce(F.col("qtd"), F.lit(0)).cast("bigint").alias("qtd"),
        F.concat(F.lit("log:"), F.col("id_registro").cast("string")).alias("origem"),
    )


def totals(ledger: DataFrame) -> DataFrame:
    """``(dia, qtd)``: one row per distinct day text, compared exactly."""
    return ledger.groupBy("dia").agg(F.sum("qtd").cast("bigint").alias("qtd"))


def merge(ledger: DataFrame, increments: DataFrame) -> DataFrame:
    """Add increments whose origin is not yet in the ledger."""
    fresh = increments.join(ledger.select("origem").distinct(), "origem", "left_anti")
    return ledger.unionByName(fresh.select("dia", "qtd", "origem"))


def read_ledger(store: LayerStore) -> DataFrame:
    """The stored ledger; a missing counter is empty."""
    stored = store.read(LAYER)
    if stored is None:
        return store.spark.createDataFrame([], LEDGER_SCHEMA)
    return stored.select("dia", "qtd", "origem")


def run_increment(spark: SparkSession, run_day: str, qtd: int, origin: str) -> DataFrame:
    return spark.createDataFrame([(run_day, int(qtd), origin)], LEDGER_SCHEMA)


def update(store: LayerStore, log_entries: DataFrame | None, run_day: str, qtd_nova: int, origin: str) -> DataFrame:
    """Fold log entries and a run's count into the stored counter, write it back as a
    new version and return the totals.  The merged ledger is materialised at its
    new path before it becomes current, so the read never races the write."""
    ledger = read_ledger(store)
    incs = run_increment(store.spark, run_day, qtd_nova, origin)
    if log_entries is not None:
        incs = log_increments(log_entries).unionByName(incs)
    merged = merge(ledger, incs)
    store.write(merged, LAYER)
    return totals(read_ledger(store))


def apply_run(store: LayerStore, log_entries: DataFrame | None, run_day: str, qtd: int, run_id: str) -> DataFrame:
    """Add a daily run's Gold row count under ``run_day`` exactly once per run id."""
    return update(store, log_entries, run_day, qtd, f"run:{run_id}")
