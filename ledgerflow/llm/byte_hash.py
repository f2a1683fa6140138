"""Hashes of many substrings of a byte string at once.

With ``P[i]`` the sum of ``byte[j] * BASE**j`` over ``j < i``, every substring's hash is
``(P[end] - P[start]) * BASE**-start``, all modulo 2**64."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_upto(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        size = max(size, 1 << 16)
        for at, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            step = np.full(size, base, np.uint64)
            step[0] = 1
            _powers[at] = np.multiply.accumulate(step)
    return _powers[0][:size], _powers[1][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    power, _ = _powers_upto(len(codes) + 1)
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * power[: len(codes)], out=out[1:])
    return out


def substrings(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the substrings ``[start, end)``, given ``prefix_sums``."""
    _, inverse = _powers_upto(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])
