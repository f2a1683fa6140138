"""Small file-system operations through Hadoop's FileSystem, so that paths on any
store the cluster uses (local, HDFS, object stores) behave alike."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class FileInfo:
    path: str
    name: str
    is_dir: bool
    size: int
    mtime: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        q = st.getPath()
        out.append(FileInfo(q.toString(), q.getName(), bool(st.isDirectory()), int(st.getLen()), int(st.getModificationTime())))
    return out


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with ``*``."""
    fs, p = _fs(spark, pattern)
    return [st.getPath().toString() for st in fs.globStatus(p) or []]


def status(spark: SparkSession, path: str) -> FileInfo | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    st = fs.getFileStatus(p)
    return FileInfo(st.getPath().toString(), st.getPath().getName(), bool(st.isDirectory()), int(st.getLen()), int(st.getModificationTime()))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or pointer), replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    return bool(fs.rename(p, q))


def delete(spark: SparkSession, path: str, recursive: bool = True) -> None:
    """Remove a path this library created itself in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, recursive)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when any of the files or folders changes."""
    import hashlib

    h = hashlib.sha1()
    for path in paths:
        st = status(spark, path)
        if st is None:
            h.update(f"{path}:missing".encode())
            continue
        entries = [st] if not st.is_dir else list_dir(spark, path)
        for e in sorted(entries, key=lambda e: e.name):
            h.update(f"{path}/{e.name}:{e.size}:{e.mtime}".encode())
    return h.hexdigest()[:16]


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (with its scheme), as Spark reports file paths."""
    fs_, p = _fs(spark, path)
    return fs_.makeQualified(p).toString()
