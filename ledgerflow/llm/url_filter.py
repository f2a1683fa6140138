"""URL filter: block and allow rules, and boosted trees for the URLs no rule decides.

A rule names a host and a path prefix (``example.com/de/``) and decides for that host and
its subdomains; the longest fitting rule wins.  The URLs that rules decide are labelled
examples.  Gradient-boosted trees learn from them by lexical features (lengths, depth,
digit ratio, character entropy, numbers of parameters, and how often the host's suffix is
blocked) and judge the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.samples import per_class_sample
from ledgerflow.session import work_root

BLOCK, ALLOW = "block", "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["n_url", "n_host", "n_path", "depth", "labels", "digit_share", "entropy", "parameters", "marks", "suffix_blocked", "suffix_seen"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for null or a URL without ``://``."""
    return F.translate(_after_scheme(url, r"^([^/?#]*)"), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    at = F.locate("://", url)
    return F.coalesce(F.when(at > 0, F.regexp_extract(F.substr(url, at + 3), pattern, 1)), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null where none fits.  ``rules`` maps
    ``host/path`` to ``block`` or ``allow``."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features of the URL's spelling; all are 0 for null."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    # Shannon entropy from how often each distinct character occurs.
    share = lambda c: (size - F.length(F.replace(url, c))) / size
    chars = F.filter(F.array_distinct(F.split(url, "")), lambda c: c != "")
    entropy = F.aggregate(chars, F.lit(0.0), lambda so_far, c: so_far - share(c) * F.log2(share(c)))
    count = lambda text, mark: F.length(text) - F.length(F.translate(text, mark, ""))
    return {
        "n_url": F.length(url), "n_host": F.length(host), "n_path": F.length(path), "depth": count(path, "/"),
        "labels": count(host, ".") + 1, "digit_share": digits / size, "entropy": entropy,
        "parameters": count(url, "&") + F.when(F.contains(url, F.lit("?")), 1).otherwise(0), "marks": count(url, "-_%~"),
    }


def _described(pages: DataFrame, rules: dict[str, str], url: str) -> DataFrame:
    """Host, path, fitting rule, its verdict and the features, under names of their own."""
    host, path = host_of(F.col(url)), path_of(F.col(url))
    parts = pages.withColumn("_url", F.struct(host.alias("host"), path.alias("path")))
    rule, verdict = longest_rule(F.col("_url.host"), F.col("_url.path"), rules)
    features = lexical_features(F.col(url), F.col("_url.host"), F.col("_url.path"))
    suffix = F.substring_index(F.col("_url.host"), ".", -1)
    return parts.withColumn("_url", F.struct("_url.*", rule.alias("rule"), verdict.alias("verdict"), suffix.alias("suffix"), *[c.cast("double").alias(k) for k, c in features.items()]))


def _suffix_counts(described: DataFrame) -> DataFrame:
    decided = described.filter(F.col("_url.verdict").isNotNull())
    return decided.groupBy(F.col("_url.suffix").alias("_suffix")).agg(
        F.count("*").alias("_seen"), F.sum((F.col("_url.verdict") == BLOCK).cast("int")).alias("_blocked")
    )


def _with_suffix(described: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the smoothed share of blocked URLs under the host's last label, leaving a decided
    URL's own verdict out."""
    own = F.col("_url.verdict").isNotNull().cast("int")
    seen = F.coalesce(F.col("_seen"), F.lit(0)) - own
    blocked = F.coalesce(F.col("_blocked"), F.lit(0)) - F.coalesce((F.col("_url.verdict") == BLOCK).cast("int"), F.lit(0))
    joined = described.join(counts, F.col("_url.suffix") == F.col("_suffix"), "left")
    extra = [((blocked + 0.5) / (seen + 1)).alias("suffix_blocked"), F.log1p(seen).alias("suffix_seen")]
    return joined.withColumn("_url", F.struct("_url.*", *extra)).drop("_suffix", "_seen", "_blocked")


def fit(decided: DataFrame, per_label: int = 5000, trees: int = 12, depth: int = 4) -> PipelineModel | str:
    """Boosted trees from rows of ``url``, ``blocked`` (0 or 1) and the features, trained on about
    ``per_label`` URLs of each label and ``4 * per_label`` in all at most.  Where all rows have
    one label, or there are none, the answer is that verdict (``allow`` for none)."""
    sample = per_class_sample(decided, "blocked", "url", per_label, 2).checkpoint()
    labels = {r[0] for r in sample.select("blocked").distinct().collect()}
    if len(labels) < 2:
        return BLOCK if labels == {1.0} else ALLOW
    boosted = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), boosted]).fit(sample.coalesce(4))


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url", into: str = "filter", **training) -> DataFrame:
    """``pages`` with a struct column ``into``: ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` and ``score``, the trees' probability that the URL is to be blocked (0 or 1
    where a rule decides).  A null URL has an empty host and path and is judged by the
    trees.  An existing column ``into`` is replaced."""
    work_root(pages.sparkSession)
    # The caller's columns travel in one struct, so no name of theirs can clash.
    kept = F.struct(*[F.col(c) for c in pages.columns if c != into])
    described = _described(pages.select(kept.alias("row"), F.col(url).alias("url")), rules, "url")
    counts = _suffix_counts(described).checkpoint()
    full = _with_suffix(described, counts)
    decided = full.filter(F.col("_url.verdict").isNotNull() & F.col("url").isNotNull())
    model = fit(decided.select("url", (F.col("_url.verdict") == BLOCK).cast("double").alias("blocked"), *[F.col(f"_url.{c}") for c in FEATURES]), **training)
    if isinstance(model, str):
        score = F.lit(1.0 if model == BLOCK else 0.0)
    else:
        rows = full.select("row", "_url", *[F.col(f"_url.{c}") for c in FEATURES])
        full = model.transform(rows).select("row", "_url", vector_to_array("probability")[1].alias("_score"))
        score = F.col("_score")
    by_rule = F.col("_url.verdict")
    score = F.when(by_rule.isNull(), score).otherwise((by_rule == BLOCK).cast("double"))
    verdict = F.coalesce(by_rule, F.when(score >= 0.5, BLOCK).otherwise(ALLOW))
    result = F.struct("_url.host", "_url.path", "_url.rule", verdict.alias("verdict"), score.alias("score"))
    return full.select("row.*", result.alias(into))
