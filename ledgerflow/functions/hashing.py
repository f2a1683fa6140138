"""Repeatable pseudo-random numbers derived from content, not from partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_int60(salt: str, value: Column) -> Column:
    """Integer value of the first 15 hex digits of MD5 of the UTF-8 text ``salt:value``.

    A non-negative 60-bit number that depends only on ``salt`` and ``value``, so
    it is equal across runs, partitionings and engines that implement MD5.
    """
    digest = F.md5(F.concat(F.lit(salt + ":"), value.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform_int(salt: str, value: Column, low: int, high: int) -> Column:
    """An integer in ``[low, high]`` picked by ``md5_int60``; nearly uniform."""
    return (F.lit(low) + F.pmod(md5_int60(salt, value), F.lit(high - low + 1))).cast("int")
