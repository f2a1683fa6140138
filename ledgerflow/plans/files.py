"""How the rows of a stored layer are spread over files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas


def files_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every day partition of a Gold folder, null included: ``cargas``, the loads its rows came
    with, ``arquivos``, the data files that hold them, and ``linhas``, its rows."""
    rows = spark.read.schema(schemas.GOLD).parquet(folder).select("data_part", "timestamp_carga", F.col("_metadata.file_path").alias("arquivo"))
    pieces = rows.groupBy("data_part", "timestamp_carga", "arquivo").agg(F.count(F.lit(1)).alias("linhas"))
    return pieces.groupBy("data_part").agg(
        F.count_distinct("timestamp_carga").alias("cargas"), F.count_distinct("arquivo").alias("arquivos"), F.sum("linhas").alias("linhas")
    )
