"""The daily counter as one JSON object file ``{"yyyy-MM-dd": count, ...}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.sources import fs


def write_counter_json(totals: DataFrame, path: str) -> None:
    """Write ``(dia, qtd)`` rows as one JSON object of day to count, replacing the file.

    The object is one value by definition of the format, so it is assembled in
    one task; its size is the number of distinct days, not of transactions.
    """
    obj = totals.agg(
        F.to_json(F.map_from_entries(F.sort_array(F.collect_list(F.struct("dia", "qtd"))))).alias("value")
    )
    obj.coalesce(1).write.mode("overwrite").text(path)


def read_counter_json(spark: SparkSession, path: str) -> DataFrame:
    """``(dia, qtd)`` rows from a counter file; a missing file gives no rows."""
    if not fs.exists(spark, path):
        return schemas.empty(spark, schemas.COUNTER)
    text = spark.read.text(path, wholetext=True)
    return text.select(F.explode(F.from_json("value", "map<string,bigint>")).alias("dia", "qtd"))
