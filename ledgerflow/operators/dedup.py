"""Keep one row per key, choosing the survivor repeatably."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import comparable_key
from ledgerflow.session import work_root

#: Up to so many hashes of repeated keys go to every task, so that all other rows stay where they are.
SENT_REPEATS = 5_000_000


def first_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: list[str] | None = None,
    nulls_first: bool = False,
) -> DataFrame:
    """One row per distinct ``keys``: the first of its rows ordered by ``order_by``
    (default: all other columns in table order), ascending, nulls last by default.

    Written as ``min`` of an order-preserving struct, so the plan is an
    aggregation with a map-side partial step: a key holding a third of all rows
    is reduced in every map task before the shuffle, instead of being sorted in
    one task as a ranking window would.  Null keys form one group.
    """
    cols = df.columns
    order = order_by if order_by is not None else [c for c in cols if c not in keys]
    payload = [c for c in cols if c not in keys]
    extra = [c for c in payload if c not in order]
    key_struct = comparable_key(order + extra, nulls_first)
    best = df.groupBy(*keys).agg(F.min(key_struct).alias("_first"))
    position = {c: i for i, c in enumerate(order + extra)}
    return best.select(
        *[F.col(c) for c in keys],
        *[F.col(f"_first.v{position[c]}").alias(c) for c in payload],
    ).select(*cols)


def first_per_key_in_place(df: DataFrame, keys: list[str]) -> DataFrame:
    """As ``first_per_key`` with its defaults, for stored rows, which are cheap to read again.

    Hashes of the keys are counted first.  Rows whose hash occurs once have no other copy and stay
    where they are; only the rest move.  Two keys that share a hash just move without need.
    """
    work_root(df.sparkSession)  # makes sure the checkpoint folder is set
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash").checkpoint()
    if repeated.count() > SENT_REPEATS:
        return first_per_key(df, keys)
    copies = hashed.join(F.broadcast(repeated), "_hash", "left_semi").select(*df.columns)
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*df.columns)
    return single.unionByName(first_per_key(copies, keys))
