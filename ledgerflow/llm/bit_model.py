"""Context mixing: how likely a run of yes-or-no choices is.

Several predictors, each knowing how its own hashed context went before, vote on a choice.  A
gated logistic mix weighs the votes; which set of weights applies depends on how much the
contexts have seen.  A last table corrects what the mix gets wrong on average.  All of it is learned from everything there is:
how contexts went is counted in tables that add up, and each task goes on learning weights and
corrections from a first guess, to be averaged by how many choices it has seen.

What is predicted is a word's spelling (its bytes and an end mark, eight choices each) or the
next word of a text (the bits of its code).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ledgerflow.llm import byte_hash

SLOT_BITS = 20
#: Words handled in one go; each makes about 70 choices when spelled and 10 when coded.
CHUNK = 6000
TRUST = 12
#: Sets of weights, by what the first context has seen and, in four steps, the last one.
GATES = TRUST * 4
_END = 32  # words hold no white space
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _squash(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -12, 12)))


def spelling_choices(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words ``data[at[i]:at[i + 1]]`` with their end marks: the slots of every choice's
    contexts (context x choice), the choice made, and the word it belongs to.  Contexts are the
    word so far and its last one to four bytes."""
    size = np.diff(at) + 1
    word = np.repeat(np.arange(len(size)), size)
    first = np.concatenate([[0], np.cumsum(size)])
    byte = np.full(first[-1], _END, np.int64)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    byte[inside] = data
    place = np.arange(first[-1]) - first[word]
    last = []
    for k in (1, 2, 3, 4):
        shifted = np.concatenate([np.zeros(k, np.int64), byte[:-k]]) if len(byte) > k else np.zeros(len(byte), np.int64)
        last.append(np.where(place >= k, shifted, 0))
    sums = byte_hash.prefix_sums(byte)
    prefix = byte_hash.substrings(sums, first[word], np.arange(first[-1]))
    short = [last[0] * 4 + np.minimum(place, 3), last[0] + (last[1] << 8), last[0] + (last[1] << 8) + (last[2] << 16), last[0] + (last[1] << 8) + (last[2] << 16) + (last[3] << 24)]
    contexts = np.stack([prefix] + [byte_hash.mix(c.astype(np.uint64) * np.uint64(8) + np.uint64(k + 1)) for k, c in enumerate(short)])
    # The choices before this one in the same byte are part of every context.
    shift = np.arange(7, -1, -1)
    node = (byte[:, None] | 256) >> (shift + 1)
    made = ((byte[:, None] >> shift) & 1).astype(bool)
    slots = ((contexts[:, :, None] + node.astype(np.uint64)) * _STEP >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
    return slots.reshape(len(contexts), -1), made.ravel(), np.repeat(word, 8)


def code_choices(code: np.ndarray, size: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for words given by the ``size`` bits of their codes, each with its contexts' hashes
    (context x word)."""
    word = np.repeat(np.arange(len(size)), size)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(word)) - 1
    bits = (code | (1 << size))[word] >> left
    slots = (contexts[:, word] + (bits >> 1).astype(np.uint64)) * _STEP >> np.uint64(64 - SLOT_BITS)
    return slots.astype(np.int32), (bits & 1).astype(bool), word


def shannon_codes(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each of some symbols and its length in bits; no code begins another, and the more
    frequent a symbol the shorter its code."""
    order = np.argsort(-times, kind="stable")
    share = times[order] / times.sum()
    size = np.maximum(np.ceil(-np.log2(share) - 1e-9), 1).astype(np.int64)
    before = np.concatenate([[0.0], np.cumsum(share)[:-1]])
    out = np.zeros((2, len(times)), np.int64)
    out[:, order] = np.floor(before * 2.0**size + 1e-9), size
    return out[0], out[1]


def no_counts(contexts: int) -> np.ndarray:
    """Context x slot x choice."""
    return np.zeros((contexts, 2 << SLOT_BITS), np.int32)


def count(counts: np.ndarray, slots: np.ndarray, made: np.ndarray) -> None:
    for table, slot in zip(counts, slots):
        np.add.at(table, slot.astype(np.intp) * 2 + made, np.int32(1))  # other types are added far more slowly


def _trusted(n: np.ndarray) -> np.ndarray:
    """How much a slot has seen, in powers of four."""
    return np.where(n < 0.5, 0, np.minimum(np.log2(np.maximum(n, 0.5)) / 2 + 1.5, TRUST - 1)).astype(np.int8)


def _voted(yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """The odds of a yes, as a logarithm."""
    return np.clip(np.log((yes + 0.1) / (no + 0.1)), -10, 10)


def _mix(weights: np.ndarray, votes: np.ndarray, trust: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inputs = votes * (trust > 0)
    gate = trust[0].astype(np.int64) * 4 + np.minimum(trust[-1] // 2, 3)
    return inputs, gate, np.einsum("ck,kc->k", inputs, weights[gate])


class Mixer:
    """A fitted mix, with everything that does not depend on the text worked out: votes, gates, and
    the log10 probability of either choice for every gate and 1/64 of mixed odds."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray, fix: np.ndarray):
        self.vote = np.stack([_voted(t[1::2].astype(np.float32), t[::2]) * (t[::2] + t[1::2] > 0) for t in counts]).astype(np.float32)
        trusted = lambda t: _trusted(t[::2] + t[1::2])
        self.first, self.last = trusted(counts[0]) * np.int8(4), np.minimum(trusted(counts[-1]) // 2, 3)
        self.weights = weights.T.astype(np.float32).copy()
        z = np.arange(-12 * 64, 12 * 64 + 1) / 64
        place = (np.clip(z, -7.99, 7.99) + 8) * 2
        low = place.astype(np.int64)
        fixed = fix[:, low] * (1 - (place - low)) + fix[:, low + 1] * (place - low)
        p = np.clip((_squash(z) + fixed) / 2, 1e-5, 1 - 1e-5)
        self.odds = np.log10(np.stack([1 - p, p], axis=2)).astype(np.float32)

    def __getstate__(self) -> dict:
        """Packed, as it travels to every task."""
        small = {**self.__dict__, "vote": self.vote.astype(np.float16)}
        return {k: (v.dtype.str, v.shape, pa.compress(v.tobytes(), "zstd", asbytes=True)) for k, v in small.items()}

    def __setstate__(self, state: dict) -> None:
        for k, (kind, shape, packed) in state.items():
            size = int(np.prod(shape)) * np.dtype(kind).itemsize
            setattr(self, k, np.frombuffer(pa.decompress(packed, size, "zstd"), kind).reshape(shape))
        self.vote = self.vote.astype(np.float32)

    def log10(self, slots: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Log10 probability of every choice made."""
        gate = (self.first[slots[0]] + self.last[slots[-1]]).astype(np.int32)
        z = sum(weight[gate] * vote[slot] for weight, vote, slot in zip(self.weights, self.vote, slots))
        cell = (np.clip(z, -12, 12) * 64 + (12 * 64 + 0.5)).astype(np.int32)
        return self.odds.ravel()[(gate * self.odds.shape[1] + cell) * 2 + made]


class Learner:
    """Weights and corrections while they are learned, from choices that were counted."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray):
        self.counts, self.weights, self.speed = counts, weights.copy(), np.zeros(weights.shape)
        self.times, self.hits = np.zeros((2, GATES, 34))

    def take(self, slots: np.ndarray, made: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
        """Learn from some choices; returns how often each cell of the corrections was met, and met by a yes."""
        # No choice has seen itself.
        no = np.maximum(np.stack([table[slot * 2] for table, slot in zip(self.counts, slots)]) - ~made, 0)
        yes = np.maximum(np.stack([table[slot * 2 + 1] for table, slot in zip(self.counts, slots)]) - made, 0)
        inputs, gate, z = _mix(self.weights, _voted(yes, no), _trusted(yes + no))
        off = made - _squash(z)
        change = np.stack([np.bincount(gate, off * x, minlength=GATES) for x in inputs], axis=1)
        self.speed = 0.98 * self.speed + 0.02 * change**2
        self.weights += rate * change / np.sqrt(self.speed + 1e-6)
        cell = gate * 34 + np.rint((np.clip(z, -7.99, 7.99) + 8) * 2).astype(np.int64)
        times = np.bincount(cell, minlength=GATES * 34).reshape(GATES, 34)
        hits = np.bincount(cell, made, minlength=GATES * 34).reshape(GATES, 34)
        self.times += times
        self.hits += hits
        return times, hits

    def packed(self) -> bytes:
        """What it has learned, weighed by the choices seen with each set of weights."""
        return np.hstack([self.weights * self.times.sum(axis=1, keepdims=True), self.times, self.hits]).tobytes()


def average(learned: list[bytes], weights: np.ndarray, fix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and corrections from those of all tasks; sets of weights that no choice used stay."""
    total = np.zeros((GATES, weights.shape[1] + 68))
    for part in learned:
        total += np.frombuffer(part).reshape(GATES, -1)
    times, hits = total[:, -68:-34], total[:, -34:]
    seen = times.sum(axis=1, keepdims=True)
    return np.where(seen > 0, total[:, :-68] / np.maximum(seen, 1), weights), (hits + 200 * fix) / (times + 200)


def first_guess(counts: np.ndarray, draw: Callable[[np.random.Generator], tuple[np.ndarray, np.ndarray]] | None, start: list[float], steps: int = 1500, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights and corrections to begin with.  ``draw`` gives slots and choices of a few counted
    words; ``start`` are the first weights, which stay without a ``draw``."""
    weights, fix = np.tile(start, (GATES, 1)), np.tile(_squash(np.arange(34) / 2 - 8), (GATES, 1))
    rng, learner = np.random.default_rng(seed), Learner(counts, weights)
    for step in range(steps if draw else 0):
        times, hits = learner.take(*draw(rng), 0.02 * (1 - step / steps))
        if step > steps // 2:
            fix += (hits - times * fix) / (times + 200)
    return learner.weights, fix
