"""Landing of the two public side files as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.csv_files import scan_csv
from ledgerflow.sources.zipped import read_zipped_records


def read_side_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a side table as delivered: CSV with a header (``.csv``), such a file in a zip
    archive (``.zip``), or Parquet."""
    if path.endswith(".csv"):
        return scan_csv(spark, path, schema)
    if path.endswith(".zip"):
        return read_zipped_records(spark, path, schema)
    return spark.read.schema(schema).option("ignoreCorruptFiles", "false").parquet(path).select(*schema.names)


def ingest_stamp(as_of: str):
    """The ingest date as ``yyyy-MM-dd`` text, equal on every row."""
    return F.date_format(F.lit(as_of).cast("date"), "yyyy-MM-dd")


def land_fraud_labels(rows: DataFrame, as_of: str) -> DataFrame:
    """Card-fraud rows with ``Class`` renamed to ``fraude`` and a ``data_part`` stamp.
    Repeated rows stay; nothing else is added or dropped."""
    return rows.withColumnsRenamed({"Class": "fraude"}).withColumn("data_part", ingest_stamp(as_of))


def land_marketing(rows: DataFrame, as_of: str) -> DataFrame:
    """Bank-marketing rows unchanged plus a ``data_part`` stamp."""
    return rows.withColumn("data_part", ingest_stamp(as_of))
