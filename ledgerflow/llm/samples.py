"""Folds and bounded training samples that depend on content, not on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int) -> Column:
    """The key's fold, from the CRC-32 of its text; null for a null key."""
    return F.crc32(key.cast("string")) % folds


def per_class_sample(rows: DataFrame, label: str, key: str, per_class: float, classes: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``label`` (all rows of rarer ones), and
    never more than ``2 * per_class * classes`` rows in all.

    A row is taken by the hash of its key, so reruns take the same rows."""
    share = rows.groupBy(F.col(label).alias("_label")).agg((F.lit(float(per_class)) / F.count("*")).alias("_share"))
    spread = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    picked = rows.join(share, F.col(label) == F.col("_label")).withColumn("_spread", spread)
    picked = picked.filter(F.col("_spread") < F.col("_share"))
    return picked.orderBy("_spread", key).limit(round(2 * per_class * classes)).drop("_label", "_share", "_spread")
