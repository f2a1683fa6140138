"""Activity sessions: maximal runs of a key's intervals, each starting before the
furthest end seen so far.

An event at time t is the interval [t, t + gap); open sessions carried from
earlier data are intervals too.  Sessions are found with gaps-and-islands
windows, but partitioned by (key, time bucket) rather than by key alone, so a
key holding a large share of the rows is spread over its buckets.  The state
that crosses bucket borders (the furthest end and the session count so far) is
carried by small per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def sessionize(intervals: DataFrame, key: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``intervals`` has ``key, s, e, c`` (start, end, weight); returns
    ``key, inicio, fim, qtd`` per session: first start, last end, total weight."""
    bucket_us = bucket_seconds * 1_000_000
    x = intervals.withColumn("_b", F.floor(F.unix_micros("s") / F.lit(bucket_us)))
    local = Window.partitionBy(key, "_b").orderBy("s", "e")
    x = x.withColumn("_local_end", F.max("e").over(local.rowsBetween(Window.unboundedPreceding, -1)))

    per_bucket = x.groupBy(key, "_b").agg(F.max("e").alias("_bucket_end"))
    across = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_before_end", F.max("_bucket_end").over(across)).drop("_bucket_end")

    x = x.join(per_bucket, [key, "_b"])
    prev_end = F.greatest("_local_end", "_before_end")
    x = x.withColumn("_new", F.when(prev_end.isNull() | (F.col("s") >= prev_end), 1).otherwise(0))
    # Rows equal in (s, e) are peers: at most one of them opens a session whatever
    # their order, and a RANGE frame gives all peers the same count, so two sorts
    # that order peers differently cannot split them.
    x = x.withColumn("_local_no", F.sum("_new").over(local.rangeBetween(Window.unboundedPreceding, Window.currentRow)))

    starts = x.groupBy(key, "_b").agg(F.sum("_new").alias("_n"))
    starts = starts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    x = x.join(starts, [key, "_b"]).withColumn("_session", F.col("_offset") + F.col("_local_no"))
    return x.groupBy(key, "_session").agg(
        F.min("s").alias("inicio"), F.max("e").alias("fim"), F.sum("c").cast("bigint").alias("qtd")
    ).drop("_session")
