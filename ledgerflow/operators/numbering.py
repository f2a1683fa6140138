"""Number a whole table by a total order, from 1 without gaps, without one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` plans a single partition:
every row of the table goes through one task.  Instead this follows how Spark
sorts globally:

1. range-partition the rows by the order (a random salt breaks ties, so a group
   of identical rows holding a third of the table is still spread out), sort
   within partitions and checkpoint, which fixes the layout once;
2. count the rows of each partition and turn the counts into a table of offsets, one row
   per partition;
3. join it, and give each row its partition's offset plus its index inside the partition.

Rows equal in every ordering column are interchangeable, so the salt does not
change the output when the order covers all columns.  The salt makes the
range-partitioning stage's output indeterminate; Spark then re-runs that whole
stage rather than single tasks when an executor is lost, and once the
checkpoint is written the layout no longer changes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import ascending
from ledgerflow.session import work_root

ROWS_PER_PARTITION = 2_000_000


def global_row_number(
    df: DataFrame,
    order_by: list[str],
    name: str = "row_num",
    nulls_first: bool = True,
    rows_per_partition: int = ROWS_PER_PARTITION,
    seed: int = 17,
    tie_break: bool = True,
    total: int | None = None,
) -> DataFrame:
    """``df`` with a ``bigint`` column ``name``: the row's position from 1 in the order
    ``order_by`` ascending (nulls first unless told otherwise), then the remaining
    columns in table order as tie-breakers.  Pass ``tie_break=False`` when
    ``order_by`` is already unique, and ``total`` when the row count is known."""
    order_cols = list(order_by)
    if tie_break:
        order_cols += [c for c in df.columns if c not in order_by]
    orders = ascending(order_cols, nulls_first)
    if total is None:
        total = df.count()
    work_root(df.sparkSession)  # makes sure the checkpoint folder is set
    parts = max(1, math.ceil(total / rows_per_partition))
    # Rows that the order tells apart need no salt.
    salted = df.withColumn("_salt", F.rand(seed)) if tie_break else df
    by = orders + [F.col("_salt").asc()] if tie_break else orders
    laid_out = salted.repartitionByRange(parts, *by).sortWithinPartitions(*by).checkpoint(eager=True)
    indexed = laid_out.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    )
    # One row per partition: few enough for one task, and for a broadcast.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = indexed.groupBy("_pid").agg(F.count("*").alias("_rows"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")).checkpoint()
    numbered = indexed.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_idx") + 1).alias(name))
