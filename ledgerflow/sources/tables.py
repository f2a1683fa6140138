"""Readers for landed tables and stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ledgerflow import schemas
from ledgerflow.sources import fs


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A landed table, ``<data_dir>/<name>.parquet``, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transacoes", schemas.RAW_TRANSACTIONS)


def scan_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored layer in any of its layouts: one Parquet file, a flat folder of
    files, or a folder partitioned ``key=value`` (the key comes back typed as in
    ``schema``).  A path that does not exist gives an empty table with ``schema``.
    A corrupt file raises rather than giving fewer rows.
    """
    if not fs.exists(spark, path):
        return schemas.empty(spark, schema)
    try:
        df = spark.read.schema(schema).option("ignoreCorruptFiles", "false").parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return schemas.empty(spark, schema)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def union_layer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stack every Parquet file of a folder whose schemas drifted: columns align by
    name and a column a file lacks is null for its rows.  Repeated rows stay."""
    return spark.read.option("mergeSchema", "true").parquet(folder)
