"""Attach columns of a side table by position: the k-th row of one order takes the
values of the k-th row of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.numbering import global_row_number
from ledgerflow.operators.ordering import comparable_key
from ledgerflow.session import work_root

#: Up to so many groups of rows that need all of their order go to every task.
SENT_GROUPS = 1_000_000


def number_side(side: DataFrame, order_by: list[str], values: dict[str, str], nulls_first: bool = True, **numbering) -> DataFrame:
    """Number the side by its order and keep ``row_num`` plus the value columns,
    renamed by ``values`` (source name to target name)."""
    numbered = global_row_number(side, order_by, nulls_first=nulls_first, **numbering)
    return numbered.select("row_num", *[F.col(src).alias(dst) for src, dst in values.items()])


def number_values(side: DataFrame, order_by: list[str], value: str, name: str, **numbering) -> DataFrame:
    """As ``number_side``, for one value that rarely differs between rows with the same first order column.

    Where it does not differ, the other order columns cannot change which position has which value, so
    only rows of groups with several values carry them to be sorted.
    """
    work_root(side.sparkSession)  # makes sure the checkpoint folder is set
    first, *finer = order_by
    groups = side.groupBy(F.col(first).alias("_group")).agg(
        F.min(value).alias("_least"), F.max(value).alias("_most"), F.count_if(F.col(value).isNull()).alias("_nulls")
    )
    mixed = groups.where("_least < _most or (_nulls > 0 and _least is not null)").select("_group", F.lit(True).alias("_mixed")).checkpoint()
    if mixed.count() > SENT_GROUPS:
        return number_side(side, order_by, {value: name}, **numbering)
    marked = side.join(F.broadcast(mixed), side[first].eqNullSafe(mixed["_group"]), "left")
    keys = marked.select(first, F.when(F.col("_mixed"), comparable_key(finer, nulls_first=True)).alias("_finer"), F.col(value).alias("_value"))
    return number_side(keys, [first, "_finer"], {"_value": name}, **numbering)


def attach_by_position(numbered: DataFrame, side_numbered: DataFrame | None, columns: dict[str, T.DataType]) -> DataFrame:
    """Left join on ``row_num``: every left row stays, values are null past the side's
    end and extra side rows are ignored.  A missing side (None) gives typed null
    columns, so the output schema never depends on which inputs were present."""
    if side_numbered is None:
        return numbered.withColumns({c: F.lit(None).cast(t) for c, t in columns.items()})
    side = side_numbered.select("row_num", *[F.col(c).cast(t).alias(c) for c, t in columns.items()])
    return numbered.join(side, on="row_num", how="left")
