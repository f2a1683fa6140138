"""Names for helper columns beside those of a caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spare_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from every column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
