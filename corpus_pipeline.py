"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept, as a table written and read again, so a lost
executor costs no more than the stage at hand.

Documents with a null or empty text, or one without letters, go in the first stage.  Repeated rows are
near copies, so one of them stays.  A null source is a source of its own.  Without documents, or
when none is left, the mix is empty."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import contamination, language, mixing, repeats, shingle_join
from ledgerflow.llm.jobs import SOURCE_WEIGHTS
from ledgerflow.llm.names import spare_name
from ledgerflow.session import work_root


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those too unlike every known language."""
    mark = spare_name(docs, "_language")
    found = language.identify(docs, language.fit(docs), into=mark)
    return found.filter(F.col(f"{mark}.accepted")).drop(mark)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.keep_one(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that more than one place of the corpus holds."""
    return _recounted(repeats.remove_repeats(docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that are mostly such."""
    return _recounted(contamination.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes."""
    return mixing.repeat_rows(mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; their tables stay in the session's shared folder."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
