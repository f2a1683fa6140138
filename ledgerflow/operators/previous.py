"""Each event with the one before it of the same key, without holding a heavy key in one task.

Events are ordered within (key, time bucket).  The first event of a bucket takes the last one of
the key's bucket before it, which small summaries of one row per bucket hand on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def attach_previous(events: DataFrame, key: str, order_by: list[str], carry: list[str], into: str = "previous", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``events`` with a struct ``into`` of the previous event's ``order_by`` and ``carry`` columns, null for
    a key's first event.  The first column of ``order_by`` is a timestamp; together they must
    tell the events of a key apart.  Rows with a null key or time are left out."""
    known = events.where(F.col(key).isNotNull() & F.col(order_by[0]).isNotNull())
    known = known.withColumn("_bucket", F.floor(F.unix_seconds(order_by[0]) / bucket_seconds))
    event = F.struct(*order_by, *carry)
    within = Window.partitionBy(key, "_bucket").orderBy(*order_by)
    across = Window.partitionBy(key).orderBy("_bucket")
    last = known.groupBy(key, "_bucket").agg(F.max(event).alias("_last"))
    handed_on = last.withColumn("_before", F.lag("_last").over(across)).drop("_last")
    placed = known.withColumn("_near", F.lag(event).over(within)).join(handed_on, [key, "_bucket"])
    return placed.withColumn(into, F.coalesce("_near", "_before")).drop("_bucket", "_near", "_before")
