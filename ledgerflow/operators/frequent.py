"""Values that hold a large share of a table's rows, without counting every value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, share: float, count: str = "qtd") -> DataFrame:
    """``column`` and ``count`` of each value, null included, that at least ``share`` of the
    rows hold.

    A sketch of bounded size names the candidates, then only those are counted, exactly.  At
    most ``1 / share`` values can qualify; the sketch keeps twenty times as many, so it
    misjudges a count by well under half of ``share``, and twice as many candidates hold all.
    """
    k, tracked = math.ceil(2 / share), max(10_000, math.ceil(20 / share))
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top"), F.count("*").alias("_rows"))
    values = F.array_distinct(F.array_append(F.col("top.item"), F.lit(None)))
    candidates = top.select(F.explode(values).alias("_value"), "_rows")
    found = df.select(column).join(candidates, F.col(column).eqNullSafe(F.col("_value")))
    counts = found.groupBy(column, "_rows").agg(F.count("*").alias(count))
    return counts.where(F.col(count) >= F.lit(share) * F.col("_rows")).drop("_rows")
