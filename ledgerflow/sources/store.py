"""Versioned layer storage.

Each write of a layer goes to a new version folder ``v000001``, ``v000002``...;
Spark's commit protocol writes ``_SUCCESS`` only after every file is in place.
Readers take the highest version holding ``_SUCCESS``, so they never see a
partly written layer, and a write that dies part-way leaves the previous
version current.  This gives "replace the whole table" semantics with atomic
publication on any Hadoop-compatible store.
"""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.sources import fs

log = logging.getLogger(__name__)

# ``v<sequence>-<writer>``: the writer suffix keeps two concurrent writers of the
# same layer from sharing a folder; readers take the highest committed one.
_VERSION = re.compile(r"^v(\d{6})(-[0-9a-f]+)?$")

#: Most tasks that write a partitioned layer without moving rows; each may add a file to every partition.
DIRECT_WRITERS = 100
#: Partitions a task writes to at once; rows of more are sorted first.
OPEN_FILES = 100
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Version folders never change once committed, so the DataFrame read from one (with its
# file listing) serves every later reader in the session, until a newer version replaces it.
_READS: dict[tuple, tuple[str, DataFrame]] = {}


class LayerStore:
    """Stored layers under one root folder, one subfolder per layer name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def _version_dirs(self, layer: str) -> list[tuple[int, str, str]]:
        """Version folders as (sequence, name, path), oldest first."""
        out = []
        for e in fs.list_dir(self.spark, self.path(layer)):
            m = _VERSION.match(e.name)
            if m and e.is_dir:
                out.append((int(m.group(1)), e.name, e.path))
        return sorted(out)

    def current(self, layer: str) -> str | None:
        """Folder of the newest committed version, or None.  Versions are checked
        from the newest down, so the cost does not grow with the history."""
        for _, _, path in reversed(self._version_dirs(layer)):
            if fs.exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def next_version(self, layer: str) -> str:
        versions = self._version_dirs(layer)
        n = versions[-1][0] + 1 if versions else 1
        return f"{self.path(layer)}/v{n:06d}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        partition_by: list[str] | None = None,
        rebalance: bool = True,
    ) -> str:
        """Store ``df`` as the new version of ``layer``, replacing the old one for readers.

        The rows of a partition are gathered into few files, unless ``rebalance`` is off."""
        target = self.next_version(layer)
        self._written.add(target)
        out = df
        if partition_by and rebalance:
            # Spread each day over several files sized by adaptive execution,
            # rather than one task per day.
            out = df.hint("rebalance", *partition_by)
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        open_files = self.spark.conf.get(_OPEN_FILES)
        self.spark.conf.set(_OPEN_FILES, str(OPEN_FILES))
        try:
            writer.parquet(target)
        finally:
            self.spark.conf.set(_OPEN_FILES, open_files)
        log.info("stored %s at %s", layer, target)
        return target

    def write_scanned(self, df: DataFrame, layer: str, partition_by: list[str]) -> str:
        """As ``write``, for rows that come straight from files.  A moderate number of tasks writes them
        where they are; only rows of larger tables move, so that a partition has few files."""
        return self.write(df, layer, partition_by, rebalance=df.rdd.getNumPartitions() > DIRECT_WRITERS)

    def discard_old(self, layer: str) -> list[str]:
        """Delete the versions of ``layer`` that its newest one replaced, if this store object wrote
        them; return the folders of the others."""
        current = self.current(layer)
        replaced = [path for _, _, path in self._version_dirs(layer) if current is not None and path < current]
        own = {path.rsplit("/", 1)[1] for path in self._written}
        left = []
        for path in replaced:
            if path.rsplit("/", 1)[1] in own:
                fs.delete(self.spark, path)
            else:
                left.append(path)
        return left

    def read(self, layer: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.current(layer)
        if path is None:
            return None
        key = (id(self.spark), self.path(layer), schema.json() if schema is not None else None)
        if key not in _READS or _READS[key][0] != path:
            _READS[key] = (path, self._read(path, schema))
        return _READS[key][1]

    def _read(self, path: str, schema: T.StructType | None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if schema is not None:
            df = df.select(*[f.name for f in schema.fields])
        return df

    def has(self, layer: str) -> bool:
        return self.current(layer) is not None

    # Small markers for resumable runs.
    def mark(self, name: str, text: str = "done") -> None:
        fs.write_text(self.spark, f"{self.root}/_markers/{name}", text)

    def marker(self, name: str) -> str | None:
        return fs.read_text(self.spark, f"{self.root}/_markers/{name}")
