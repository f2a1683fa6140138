"""Comma-separated files with a header, as other systems deliver them.

Fields go to columns by the names in each file's own header, so their order does not matter.
Quoted fields may hold commas, quotes (doubled) and line breaks.  Lines may end in a line feed,
with or without a carriage return.  An empty field, quoted or not, is null, and so is a number
that cannot be read; all else stays as it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources import fs


def typed_by_name(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns brought to a schema; a column that ``rows`` lacks is null."""
    text = lambda f: F.nullif(F.col(f"`{f.name}`"), F.lit("")) if f.name in rows.columns else F.lit(None).cast("string")
    return rows.select(*[text(f).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def _files(spark: SparkSession, path: str) -> list[str]:
    """The files of a folder, hidden ones left out, or the path itself."""
    found = fs.status(spark, path)
    if found is None or not found.is_dir:
        return [path]
    return sorted(e.path for e in fs.list_dir(spark, path) if not e.is_dir and not e.name.startswith(("_", ".")))


def _has_long_records(spark: SparkSession, files: list[str]) -> bool:
    """Whether a record may go on over several lines: its first line then has an open quote."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(files).filter(quotes % 2 == 1).isEmpty()


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A CSV file or a folder of them, typed by ``schema`` when given (so a code like '001' stays
    text), otherwise by inference, which takes the first header for all.

    Large files are read in parallel pieces.  Only where records go on over several lines is a
    file left whole, since a piece could then begin inside a record."""
    files = _files(spark, path)
    if not files:
        return spark.createDataFrame([], schema or T.StructType([]))
    reader = lambda: spark.read.option("header", "true").option("escape", '"').option("multiLine", str(long_records).lower())
    long_records = _has_long_records(spark, files)
    if schema is None:
        return reader().option("inferSchema", "true").csv(files)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    alike: dict[tuple, list[str]] = {}
    for file in files:
        alike.setdefault(tuple(reader().csv(file).columns), []).append(file)
    return reduce(DataFrame.unionAll, [typed_by_name(reader().csv(same), schema) for same in alike.values()])
