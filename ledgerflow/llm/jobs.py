"""Named corpus jobs: each takes a session and the folder holding the tables and returns
its result as a DataFrame, with small exact types in place of texts where a digest says
enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import contamination, language, mixing, nearest, quality, repeats, shingle_join, text_model, text_rules, url_filter
from ledgerflow.llm.samples import fold

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SOURCE_WEIGHTS = (3, 1, 2)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(key: str, folds: int, number: int):
    """Whether the key's fold has this number; false for a null key."""
    return F.coalesce(fold(F.col(key), folds) == number, F.lit(False))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its URL: by rule, else by trees learned from the rules."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "filter.*")


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = repeats.find_repeats(docs).withColumn("digest", repeats.removal_digest(F.col("text"), F.col("repeats")))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return found.select("doc_id", n_bytes.alias("n_bytes"), "digest.*")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of benchmark items, and of which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_leaks(docs, _table(spark, folder, "benchmark"))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    items = F.col("leaks.items")
    return found.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150 % of the corpus takes of each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    taken = F.col("mix.size") * F.col("mix.copies")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), "mix.copies")


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and its number of links."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = shingle_join.similar_groups(docs)
    return found.select("doc_id", F.col("near.group").alias("class_id"), F.col("near.n_links").alias("n_links"), F.col("near.first").alias("kept"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _in_fold("doc_id", 3, 1))
    model = language.fit(docs.filter(~F.col("held_out")))
    found = language.identify(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.search(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels outside the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _in_fold("doc_id", 3, 1))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.fit(docs.filter(~F.col("held_out")), labels=labels)
    scored = quality.score(docs, model, into="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by plain counts and by a model of the other documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _in_fold("doc_id", 7, 2))
    scored = text_model.score_texts(docs.withColumn("learn", ~F.col("held_out")), "learn")
    return scored.select("doc_id", "held_out", "model.*")


def check_text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of the quality rules for every document, and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return text_rules.check(docs, text_rules.language_references(docs)).select("doc_id", "rules.*")
