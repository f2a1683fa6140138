"""Exports of Gold for people outside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = ["genero", "faixa_idade", "estado"]
FACTS = ["data_part", "tipo", "banco_origem_nome", "banco_destino_nome", "valor", "fraude"]


def anonymous_export(gold: DataFrame, k: int = 5) -> DataFrame:
    """Gold rows without ids, and without rows whose profile (gender, ten-year age band and state)
    fits fewer than ``k`` different customers.  Null is a value like any other in a profile; a
    null or negative age gives a null band.  Repeated rows stay."""
    decade = F.floor(F.col("idade") / 10) * 10
    band = F.when(F.col("idade") >= 0, F.concat_ws("-", decade.cast("string"), (decade + 9).cast("string")))
    rows = gold.withColumn("faixa_idade", band)
    common = rows.groupBy(*PROFILE).agg(F.count_distinct("id_cliente").alias("_n")).where(F.col("_n") >= k)
    common = common.select(*[F.col(c).alias(f"_{c}") for c in PROFILE])
    alike = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PROFILE]
    return rows.join(common, alike, "left_semi").select(*PROFILE, *FACTS)
