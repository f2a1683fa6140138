"""Text quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages of ``PASSAGE`` bytes that together cover its whole
text.  Each passage is encoded from its letter shapes (which kinds of characters
follow each other) and from how much of it repeats.  A gated attention network
learns which passages tell about the label, and the document is scored on the
attention-weighted mean of its passages.  Only document labels are needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.arrow_text import byte_column, row_blocks
from ledgerflow.llm.samples import per_class_sample

PASSAGE = 512
BLOCK_BYTES = 1 << 20
# Kinds of bytes: lower case, upper case, digits, non-ASCII, space, line ends, and the
# common marks one by one.
_KINDS = np.full(256, 15, np.uint8)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 3
for _kind, _marks in enumerate([b" \t", b"\n\r", b".", b",;:", b"!?", b"'\"()-", b"|", b"<>/=", b"#$%&*", b"@_~^+", b"{}[]\\"], 4):
    _KINDS[list(_marks)] = _kind
SHAPES = 16 * 16
FEATURES = SHAPES + 2


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of the texts (passage x feature), and the number of the
    first passage of each text plus the total.  An empty text is one empty passage."""
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // PASSAGE)))])
    total = int(first[-1])
    text = np.repeat(np.arange(len(sizes)), sizes)
    passage = first[text] + (np.arange(len(data)) - offsets[text]) // PASSAGE
    size = np.bincount(passage, minlength=total)
    out = np.zeros((total, FEATURES), np.float32)
    for low in range(0, total, 2048):
        a, b = np.searchsorted(passage, [low, low + 2048])
        _shapes_and_news(data[a:b], passage[a:b] - low, out[low : low + 2048])
    out[:, : SHAPES + 1] /= np.maximum(size, 1)[:, None]
    out[:, :SHAPES] = np.sqrt(out[:, :SHAPES])
    out[:, SHAPES + 1] = size / PASSAGE
    return out, first


def _shapes_and_news(data: np.ndarray, passage: np.ndarray, out: np.ndarray) -> None:
    """Count, for each passage, its pairs of byte kinds and its distinct 8-byte strings."""
    if len(data) < 2:
        return
    kind = _KINDS[data].astype(np.int64)
    inside = passage[1:] == passage[:-1]
    pair = passage[1:] * SHAPES + kind[:-1] * 16 + kind[1:]
    out[:, :SHAPES] = np.bincount(pair[inside], minlength=len(out) * SHAPES).reshape(len(out), SHAPES)
    if len(data) < 8:
        return
    gram = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        gram = gram << np.uint64(8) | data[k : len(data) - 7 + k]
    slot = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(51)).astype(np.int64)
    inside = passage[7:] == passage[:-7]
    seen = np.zeros((len(out), 1 << 13), bool)
    seen[passage[:-7][inside], slot[inside]] = True
    out[:, SHAPES] = seen.sum(axis=1)


@dataclass
class QualityModel:
    """Passage encoder, gated attention (two gates and a direction) and output layer."""

    params: dict[str, np.ndarray]

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _sigmoid(_forward(self.params, features, first)["z"])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _forward(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    h = np.tanh(x @ p["encode"] + p["shift"])
    t, g = np.tanh(h @ p["look"]), _sigmoid(h @ p["gate"])
    weigh = (t * g) @ p["attend"]
    bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
    e = np.exp(weigh - np.maximum.reduceat(weigh, first[:-1])[bag])
    a = e / np.add.reduceat(e, first[:-1])[bag]
    m = np.add.reduceat(a[:, None] * h, first[:-1], axis=0)
    return {"h": h, "t": t, "g": g, "a": a, "bag": bag, "m": m, "z": m @ p["out"] + p["bias"]}


def fit_arrays(features: np.ndarray, first: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 64, rate: float = 3e-3, decay: float = 1e-4, seed: int = 3) -> QualityModel:
    """Train on bags of passages by Adam; both labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    p = {"encode": draw(features.shape[1], hidden) * 2, "shift": np.zeros(hidden), "look": draw(hidden, hidden), "gate": draw(hidden, hidden), "attend": draw(hidden), "out": draw(hidden), "bias": np.zeros(())}
    mean, speed = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    step = 0
    for epoch in range(epochs):
        for docs in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            at = np.concatenate([[0], np.cumsum(np.diff(first)[docs])])
            x, y = features[rows], labels[docs]
            f = _forward(p, x, at)
            dz = (_sigmoid(f["z"]) - y) * np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(docs)
            dm = dz[:, None] * p["out"]
            da = (dm[f["bag"]] * f["h"]).sum(axis=1)
            dw = f["a"] * (da - np.add.reduceat(f["a"] * da, at[:-1])[f["bag"]])
            dt, dg = dw[:, None] * p["attend"] * f["g"] * (1 - f["t"] ** 2), dw[:, None] * p["attend"] * f["t"] * f["g"] * (1 - f["g"])
            dh = (f["a"][:, None] * dm[f["bag"]] + dt @ p["look"].T + dg @ p["gate"].T) * (1 - f["h"] ** 2)
            grads = {"encode": x.T @ dh, "shift": dh.sum(axis=0), "look": f["h"].T @ dt, "gate": f["h"].T @ dg, "attend": (f["t"] * f["g"]).T @ dw, "out": f["m"].T @ dz, "bias": dz.sum()}
            step += 1
            for k, g in grads.items():
                g = g + decay * p[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                speed[k] = 0.999 * speed[k] + 0.001 * g * g
                p[k] = p[k] - rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(speed[k] / (1 - 0.999**step)) + 1e-8)
    # The two labels weighed the same in training; the bias returns to their real shares.
    p["bias"] = p["bias"] + np.log(share / (1 - share))
    return QualityModel({k: np.asarray(v, np.float32) for k, v in p.items()})


def fit(docs: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", per_label: int = 2000, labels: DataFrame | None = None) -> QualityModel | None:
    """Train on about ``per_label`` documents of each label (0 and 1), ``4 * per_label`` in
    all at most.  Labels are a column of ``docs``, or of the table ``labels`` with the same key.
    Rows with a null key or label are left out; a null text is an empty one, and of documents
    with the same key one counts.  Without rows of both labels there is no model.

    Keys and labels alone are sampled; then only the sampled documents' texts are fetched."""

    @arrow_udf("struct<passages: int, features: binary>")
    def bags(column: pa.Array) -> pa.Array:
        found = [passages(*byte_column(column.slice(i, 1)))[0] for i in range(len(column))]
        # Documents of very many passages train on an even spread of them.
        found = [x[np.linspace(0, len(x) - 1, min(len(x), 64)).astype(int)] for x in found]
        return pa.StructArray.from_arrays([pa.array([len(x) for x in found], pa.int32()), pa.array([x.astype(np.float16).tobytes() for x in found], pa.binary())], ["passages", "features"])

    known = docs.select(key, label) if labels is None else docs.select(key).join(labels.select(key, label), key)
    known = known.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    picked = per_class_sample(known, label, key, per_label, 2).dropDuplicates([key])
    texts = docs.select(F.col(key), F.col(text)).join(F.broadcast(picked), key).dropDuplicates([key])
    rows = texts.select(F.col(key).cast("string").alias("key"), bags(F.col(text)).alias("bag"), F.col(label).alias("label")).select("key", "bag.*", "label").collect()
    rows.sort(key=lambda r: r.key)  # the order of training must not depend on the shuffle
    labels = np.array([r.label for r in rows], float)
    if len(set(labels)) < 2:
        return None
    features = np.frombuffer(b"".join(r.features for r in rows), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit_arrays(features, np.concatenate([[0], np.cumsum([r.passages for r in rows])]), labels)


def score(docs: DataFrame, model: QualityModel | None, text: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with a double column ``into`` from 0 to 1: how likely the label is 1.  A null
    text counts as an empty one; without a model every score is 0.5.  An existing column
    of that name is replaced."""
    if model is None:
        return docs.withColumn(into, F.lit(0.5))

    @arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        data, offsets = byte_column(column)
        out = np.zeros(len(column))
        for a, b in row_blocks(offsets, BLOCK_BYTES):
            out[a:b] = model.scores(*passages(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
        return pa.array(out)

    return docs.withColumn(into, rate(F.col(text)))
