"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed subwords (byte 2-, 3- and
4-grams around letters), followed by a linear softmax.  Embeddings and softmax are
trained together by stochastic gradient descent in numpy on a bounded sample.  A
held-back part of that sample sets the softmax temperature, so that scores are
probabilities, and the score below which a text is rejected.

Once trained, embeddings and softmax multiply out to one score per subword bucket
and language, so a text of any length costs one pass over its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.arrow_text import byte_column, pieces
from ledgerflow.llm.samples import per_class_sample

UNKNOWN = "und"
BUCKET_BITS = 12
SUBWORD_SIZES = (2, 3, 4)
# Letters keep their (lower-cased) byte; every other ASCII byte separates words.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint32)


def subword_shares(text: np.ndarray) -> np.ndarray:
    """Share of each hashed subword in the text; all zero for a text without letters."""
    counts = np.zeros(1 << BUCKET_BITS)
    for piece in pieces(text, max(SUBWORD_SIZES) - 1):
        code = _LETTERS[piece]
        gram = code
        for n in range(2, max(SUBWORD_SIZES) + 1):
            gram = gram[:-1] * np.uint32(0x01000193) + code[n - 1 :]
            if n in SUBWORD_SIZES:
                bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
                counts += np.bincount(bucket[code[1 : len(gram) + 1] > 0], minlength=len(counts))
    return (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # subword bucket x language
    bias: np.ndarray
    min_score: float

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(shares @ self.weights + self.bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_arrays(
    shares: np.ndarray, labels: list[str], dim: int = 16, epochs: int = 60, rate: float = 0.5, batch: int = 32, seed: int = 5
) -> LanguageModel:
    """Train on subword shares (text x bucket) and their languages."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    scale = np.float32(np.sqrt(shares.shape[1]))  # brings shares to the size gradient steps expect
    x = shares * scale
    order = rng.permutation(len(y))
    held, train = order[: len(y) // 5], order[len(y) // 5 :]
    embed = rng.normal(0, 0.1, (x.shape[1], dim)).astype(np.float32)
    out, bias = np.zeros((dim, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            hidden = x[rows] @ embed
            gap = _softmax(hidden @ out + bias)
            gap[np.arange(len(rows)), y[rows]] -= 1
            gap *= step / max(len(rows), 1)
            back = gap @ out.T
            out -= hidden.T @ gap
            bias -= gap.sum(axis=0)
            embed -= x[rows].T @ back
    weights = (embed @ out) * scale
    sharp, floor = 1.0, 0.0
    if len(held):
        z = shares[held] @ weights + bias
        loss = {t: -np.log(_softmax(z * t)[np.arange(len(held)), y[held]] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        sharp = min(loss, key=loss.get)
        p = _softmax(z * sharp)
        right = p[p.argmax(axis=1) == y[held]] if len(languages) > 1 else p
        # A text is rejected when its lead over a blind guess is under a quarter of the
        # lead of the least sure text that the held-back part got right.
        blind = 1 / len(languages)
        floor = blind + (right.max(axis=1).min() - blind) / 4 if len(right) else blind
    return LanguageModel(languages, (weights * sharp).astype(np.float32), bias * np.float32(sharp), float(floor))


def fit(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", per_language: int = 400, languages: int = 8) -> LanguageModel | None:
    """Train on about ``per_language`` labelled texts of each language.  Beyond ``languages`` languages
    each gets an equal part of ``per_language * languages`` texts, so the sample stays bounded and
    no language is left out for being rare.  Rows whose text, label or key is null are left out, and
    of rows with the same key one counts; without any row there is no model.

    Keys and labels alone are sampled; then only the sampled texts are fetched."""

    @arrow_udf("binary")
    def shares(column: pa.Array) -> pa.Array:
        data, at = byte_column(column)
        return pa.array([subword_shares(data[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())

    known = docs.filter(has_letter(F.col(text)) & F.col(label).isNotNull() & F.col(key).isNotNull())
    found = max(docs.select(label).distinct().count(), 1)
    picked = per_class_sample(known.select(key, label), label, key, per_language * min(1, languages / found), found).dropDuplicates([key])
    texts = known.select(key, text).join(F.broadcast(picked), key).dropDuplicates([key])
    rows = texts.select(F.col(key).cast("string").alias("key"), shares(F.col(text)).alias("shares"), F.col(label).alias("label")).collect()
    rows.sort(key=lambda r: r.key)  # the order of training must not depend on the shuffle
    if not rows:
        return None
    return fit_arrays(np.stack([np.frombuffer(r.shares, np.float32) for r in rows]), [r.label for r in rows])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into``: ``lang`` (a learned language, or ``und`` for a
    null text, one without a letter, or without a model), ``score`` (its probability; 0 for
    ``und``) and ``accepted`` (whether the score passes the model's floor).  An existing
    column of that name is replaced."""
    kind = "struct<lang: string, score: double, accepted: boolean>"
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return docs.withColumn(into, nothing)

    @arrow_udf(kind)
    def guess(column: pa.Array) -> pa.Array:
        data, at = byte_column(column)
        best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
        for start in range(0, len(column), 256):
            rows = range(start, min(start + 256, len(column)))
            p = model.scores(np.stack([subword_shares(data[at[i] : at[i + 1]]) for i in rows]))
            best[rows.start : rows.stop], score[rows.start : rows.stop] = p.argmax(axis=1), p.max(axis=1)
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(score >= model.min_score)], ["lang", "score", "accepted"])

    return docs.withColumn(into, F.when(has_letter(F.col(text)), guess(F.col(text))).otherwise(nothing))
