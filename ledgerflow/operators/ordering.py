"""Sort specifications shared by dedup and numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending(columns: list[str], nulls_first: bool) -> list[Column]:
    """Ascending sort orders; strings compare by code point (Spark compares UTF-8 bytes)."""
    return [
        F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last()
        for c in columns
    ]


def comparable_key(columns: list[str], nulls_first: bool) -> Column:
    """A struct that compares like ``ORDER BY columns ASC NULLS FIRST|LAST``.

    Each column contributes a null flag then its value, so the struct's natural
    ordering puts nulls where asked.  ``min`` over this struct picks the first row.
    """
    parts = []
    for i, c in enumerate(columns):
        flag = F.col(c).isNotNull() if nulls_first else F.col(c).isNull()
        parts += [flag.alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*parts)
