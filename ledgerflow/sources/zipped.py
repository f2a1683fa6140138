"""CSV files delivered inside zip archives.

Archives are unpacked on the executors, so the work spreads across archives.  An archive
cannot be split: one task unpacks it bit by bit.  Archives are never modified or
removed.  They can be read as lines ``(arquivo, num_linha, texto)``, the same shape
as landed CSV lines, so parsing and quarantine are shared, or as whole records, whose
quoted fields may hold line breaks.
"""

from __future__ import annotations

import csv
import io
import itertools
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from typing import IO

import pandas as pd
import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.errors import PySparkValueError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources import fs
from ledgerflow.sources.csv_files import typed_by_name

LINES_SCHEMA = "arquivo string, num_linha int, texto string"
BATCH_LINES = 100_000
#: Text of records that is parsed at once; a record may be as long as that.
BLOCK_BYTES = 64 << 20
#: Columns of a delivered file that are sure to be read as text.
MOST_COLUMNS = 10_000


def _unpacker(root: str, member: str | None):
    prefix = root.rstrip("/") + "/"

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rel = path[len(prefix):] if path.startswith(prefix) else path
                source = rel[: -len(".zip")] if rel.endswith(".zip") else rel
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    name = member or next(n for n in archive.namelist() if n.endswith(".csv"))
                    with io.TextIOWrapper(archive.open(name), "utf-8", newline="\n") as lines:
                        start = 1
                        while chunk := [line.removesuffix("\n") for line in itertools.islice(lines, BATCH_LINES)]:
                            numbers = pd.Series(range(start, start + len(chunk)), dtype="int32")
                            yield pd.DataFrame({"arquivo": source, "num_linha": numbers, "texto": chunk})
                            start += len(chunk)

    return unpack


def read_zipped_lines(spark: SparkSession, folder: str, member: str | None = "bank.csv") -> DataFrame:
    """Lines of ``member`` (None: the first CSV file) in every ``*.zip`` under ``folder``.  ``arquivo`` is the
    archive's path relative to ``folder`` without the ``.zip`` ending (the path
    of the file the archive was made from); ``num_linha`` counts from 1 inside
    the member; texts keep any carriage return."""
    return _archives(spark, folder).mapInPandas(_unpacker(fs.qualify(spark, folder), member), LINES_SCHEMA)


def _archives(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
    return reader.load(path).select("path", "content")


def _archive_parts(spark: SparkSession, path: str) -> DataFrame:
    """The bytes of the archives at ``path`` in order, as rows ``(file, part)``, each archive within one task.

    A single value holds 2 GB at most, so archives are cut at their line feeds, as if they were text."""
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
    parts = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("no"),
        F.col("value").cast("binary").alias("part"),
    )
    found = fs.status(spark, path)
    if found is not None and not found.is_dir and found.size == 0:
        raise PySparkValueError(f"{path} is empty, so it is no zip archive")
    gathered = parts.repartition("file") if found is not None and found.is_dir else parts.coalesce(1)
    return gathered.sortWithinPartitions("file", "start", "no").select("file", "part")


def _record_reader(names: list[str]) -> Callable[[IO[bytes]], Iterator[pa.RecordBatch]]:
    """Reads the named columns of a CSV file with a header, as texts; those that a record or the file lacks are null."""

    def records(text: IO[bytes]) -> Iterator[pa.RecordBatch]:
        odd: list[str] = []  # records with more or fewer fields than the header

        def set_apart(record: pa_csv.InvalidRow) -> str:
            odd.append(record.text)
            return "skip"

        # The header is read as a record, as a name may stand in it twice.
        read = pa_csv.ReadOptions(block_size=BLOCK_BYTES, autogenerate_column_names=True)
        parse = pa_csv.ParseOptions(newlines_in_values=True, invalid_row_handler=set_apart)
        texts = pa_csv.ConvertOptions(column_types={f"f{i}": pa.string() for i in range(MOST_COLUMNS)}, strings_can_be_null=False)
        pick = None
        for batch in pa_csv.open_csv(text, read, parse, texts):
            if pick is None:
                header = [column[0].as_py() for column in batch.columns]
                pick = [header.index(n) if n in header else None for n in names]
                batch = batch.slice(1)
            nothing = pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays([nothing if i is None else batch.column(i) for i in pick], names)
            if odd:
                rows = [next(csv.reader(io.StringIO(record, newline=""))) for record in odd]
                odd.clear()
                fields = [[r[i] if i is not None and i < len(r) else None for r in rows] for i in pick]
                yield pa.RecordBatch.from_arrays([pa.array(f, pa.string()) for f in fields], names)

    return records


def read_zipped_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of the first CSV file in every zip archive at ``path`` (an archive or a folder),
    under the same rules as ``csv_files.scan_csv``.

    The task that reads an archive keeps it packed in a temporary file of its own, not in memory."""
    records = _record_reader(schema.names)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        parts = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for _, same in itertools.groupby(parts, key=lambda row: row[0]):
            with tempfile.TemporaryFile() as packed:
                packed.write(next(same)[1])
                for _, part in same:
                    packed.write(b"\n")
                    packed.write(part)
                with zipfile.ZipFile(packed) as archive:
                    name = next(n for n in archive.namelist() if n.endswith(".csv"))
                    with archive.open(name) as text:
                        if text.peek(1):
                            yield from records(text)

    texts = T.StructType([T.StructField(n, T.StringType()) for n in schema.names])
    return typed_by_name(_archive_parts(spark, path).mapInArrow(unpack, texts), schema)
