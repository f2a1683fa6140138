"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

A suffix is of type S when it is smaller than the next one and of type L otherwise; an S
after an L starts a leftmost-smaller substring.  Once the suffixes at those starts are in
order, two scans over the buckets of equal first symbols put all others in place.  The
scans handle a bucket's entries together instead of one at a time, which keeps their
linear work inside numpy.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (unsigned bytes) in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text))
    s = np.concatenate([text.astype(np.int16) + 1, [0]]).astype(np.int16)  # 0 ends the text
    small = _is_smaller(s)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    # Induced from any order of the starts, the substrings between them come out sorted.
    rough = _induce(s, small, starts)
    sorted_starts = rough[np.isin(rough, starts, assume_unique=True)] if len(starts) < 64 else rough[_mask(len(s), starts)[rough]]
    names = _names(s, starts, sorted_starts)
    return _induce(s, small, starts[_order(names)])[1:]


def _mask(size: int, at: np.ndarray) -> np.ndarray:
    out = np.zeros(size, bool)
    out[at] = True
    return out


def _is_smaller(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; within a run of equal symbols the run's
    end decides."""
    n = len(s)
    differs = np.append(s[1:] != s[:-1], True)
    end = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    up = np.append(s[1:] > s[:-1], True)
    return up[end]


def _induce(s: np.ndarray, small: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from that of the leftmost-smaller ``starts``."""
    n, symbols = len(s), int(s.max()) + 1
    ends = np.cumsum(np.bincount(s, minlength=symbols))
    heads = np.concatenate([[0], ends[:-1]])
    out = np.full(n, -1, np.int64)

    by_symbol = starts[np.argsort(s[starts], kind="stable")]
    seeds = np.concatenate([[0], np.cumsum(np.bincount(s[starts], minlength=symbols))])
    used = heads.copy()

    def put(found: np.ndarray) -> None:
        symbol = s[found]
        order = np.argsort(symbol, kind="stable")
        count = np.bincount(symbol, minlength=symbols)
        first = np.cumsum(count) - count
        symbol = symbol[order]
        out[used[symbol] + np.arange(len(found)) - first[symbol]] = found[order]
        np.add(used, count, out=used)

    def before(entries: np.ndarray, kind: bool) -> np.ndarray:
        entries = entries[entries > 0] - 1
        return entries[small[entries] == kind]

    # Left to right: each entry puts the L suffix before it at the front of its bucket.
    for symbol in range(symbols):
        at = heads[symbol]
        while at < used[symbol]:
            at, entries = used[symbol], out[at : used[symbol]]
            if len(found := before(entries, False)):
                put(found)
        if seeds[symbol] < seeds[symbol + 1] and len(found := before(by_symbol[seeds[symbol] : seeds[symbol + 1]], False)):
            put(found)
    # Right to left: each entry puts the S suffix before it at the back of its bucket.
    left = used.copy()
    used = np.zeros(symbols, np.int64)
    back = np.full(n, -1, np.int64)

    def put_back(found: np.ndarray) -> None:
        symbol = s[found]
        order = np.argsort(symbol, kind="stable")
        count = np.bincount(symbol, minlength=symbols)
        first = np.cumsum(count) - count
        symbol = symbol[order]
        back[ends[symbol] - 1 - used[symbol] - np.arange(len(found)) + first[symbol]] = found[order]
        np.add(used, count, out=used)

    back[0] = n - 1  # the end of the text is the smallest suffix
    for symbol in range(symbols - 1, 0, -1):
        at = 0
        while at < used[symbol]:
            entries = back[ends[symbol] - used[symbol] : ends[symbol] - at][::-1]
            at = used[symbol]
            if len(found := before(entries, True)):
                put_back(found)
        if heads[symbol] < left[symbol] and len(found := before(out[heads[symbol] : left[symbol]][::-1], True)):
            put_back(found)
    return np.where(back >= 0, back, out)


def _names(s: np.ndarray, starts: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """Number the leftmost-smaller substrings by rank, equal ones alike; in text order."""
    stop = np.append(starts[1:], len(s) - 1)
    place = np.zeros(len(s), np.int64)
    place[starts] = np.arange(len(starts))
    size = stop[place[in_order]] - in_order
    differs = size[1:] != size[:-1]
    live, step = np.flatnonzero(~differs), 0
    while len(live):
        same = s[in_order[live] + step] == s[in_order[live + 1] + step]
        differs[live[~same]] = True
        live = live[same]
        step += 1
        live = live[size[live] >= step]
    rank = np.concatenate([[0], np.cumsum(differs)])
    names = np.empty(len(starts), np.int64)
    names[place[in_order]] = rank
    return names


def _order(names: np.ndarray) -> np.ndarray:
    """Suffixes of the shorter string of names in order.  Its alphabet is about as large as
    itself, so buckets no longer help; each round sorts by twice as many names instead."""
    n, step = len(names), 1
    order = np.argsort(names)
    while n > 1 and names[order[-1]] < n - 1:
        key = (names + 1) * (n + 2)
        key[: n - step] += names[step:] + 1
        order = np.argsort(key)
        ordered = key[order]
        names = np.empty(n, np.int64)
        names[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        step *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix before its own in ``order`` (-1 for the first) and the length
    of their common prefix.

    Where the symbols before both suffixes agree, the prefix is that of the position
    before less one; only the others are compared symbol by symbol, eight at a time."""
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    eight = np.zeros(n + 8, np.uint64)
    for k in range(8):
        eight |= padded[k : n + 8 + k].astype(np.uint64) << np.uint64(8 * k)
    at = np.arange(n)
    follows = np.zeros(n, bool)
    inner = (at > 0) & (before > 0)
    follows[inner] = text[at[inner] - 1] == text[before[inner] - 1]
    head = np.flatnonzero(~follows)
    length = np.zeros(n, np.int64)
    live, done = head[before[head] >= 0], 0
    while len(live):
        other = before[live]
        room = n - np.maximum(live, other) - done
        gap = eight[np.minimum(live + done, n)] ^ eight[np.minimum(other + done, n)]
        # The lowest differing byte, from the lowest set bit.
        low = gap & (~gap + np.uint64(1))
        same = np.where(gap == 0, 8, np.log2(np.maximum(low, np.uint64(1)).astype(np.float64)).astype(np.int64) >> 3)
        more = np.minimum(same, room)
        length[live] += more
        live = live[more == 8]
        done += 8
    last = np.maximum.accumulate(np.where(follows, -1, at))
    return before, np.maximum(length[last] - (at - last), 0)
