"""Municipality records flattened to (city, state) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.session import work_root
from ledgerflow.sources import fs

UNKNOWN_CITY = "Desconhecido"
UNKNOWN_STATE = "??"


def flatten_municipalities(records: DataFrame) -> DataFrame:
    """``(id, cidade, estado)`` per record: cidade is ``nome``, estado is
    ``microrregiao.mesorregiao.UF.sigla``.  If the name or any step of the path is
    null, both become the fallback pair ``("Desconhecido", "??")`` and the row is
    kept.  Names are kept as stored."""
    uf = F.col("microrregiao.mesorregiao.UF")
    broken = (
        F.col("nome").isNull()
        | F.col("microrregiao").isNull()
        | F.col("microrregiao.mesorregiao").isNull()
        | uf.isNull()
        | uf.getField("sigla").isNull()
    )
    return records.select(
        F.col("id"),
        F.when(broken, F.lit(UNKNOWN_CITY)).otherwise(F.col("nome")).alias("cidade"),
        F.when(broken, F.lit(UNKNOWN_STATE)).otherwise(uf.getField("sigla")).alias("estado"),
    )


def fallback_entries(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(None, UNKNOWN_CITY, UNKNOWN_STATE)], "id bigint, cidade string, estado string")


def load_municipalities(spark: SparkSession, path: str, fmt: str | None = None, check_empty: bool = True) -> DataFrame:
    """Read nested municipality records with a declared schema (Parquet, or a JSON
    array with ``fmt="json"`` or a path ending in ``.json``) and flatten them.  A missing or empty input gives the
    single fallback row ``(null, "Desconhecido", "??")``.  Callers that count the
    entries anyway (the location draw) pass ``check_empty=False`` and handle an
    empty list themselves, saving a job."""
    if not fs.exists(spark, path):
        return fallback_entries(spark)
    reader = spark.read.schema(schemas.MUNICIPALITIES)
    if fmt == "json" or (fmt is None and path.endswith(".json")):
        # One task reads an array, so it is read once and its few columns are kept.
        work_root(spark)
        flat = flatten_municipalities(reader.option("multiLine", "true").json(path)).checkpoint()
    else:
        flat = flatten_municipalities(reader.parquet(path))
    if check_empty and flat.isEmpty():
        return fallback_entries(spark)
    return flat
