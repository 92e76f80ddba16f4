"""Suffix arrays of a few megabytes of text, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text codes, suffix array and ranks of ``pieces`` laid end to end.

    Each piece ends in a mark of its own, so no common prefix leaves a piece.
    Larsson and Sadakane: groups of suffixes equal in their first h symbols are
    refined by the rank h symbols on, which doubles h; settled ones are left out.
    """
    marks, data = len(pieces), np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    codes = data.astype(np.int64) + marks
    codes[np.cumsum([len(p) + 1 for p in pieces]) - 1] = np.arange(marks)
    n, base = len(codes), marks + 256
    after = lambda values, h: np.concatenate([values[h:], np.zeros(min(h, n), np.int64)])[:n]
    pair = codes * base + after(codes, 1)
    h = 2
    if base < 1 << 15:
        pair, h = pair * base * base + after(pair, 2), 4
    order = np.argsort(pair, kind="stable")
    rank = np.empty(n, np.int64)
    active, keys, first = order, pair[order], np.arange(n)
    while True:
        # A group's rank is the place of its first suffix in the array.
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))
        rank[active] = first[start]
        alone = fresh & np.concatenate([fresh[1:], [True]])
        active, first = active[~alone], first[~alone]
        if not len(active):
            break
        keys = rank[active] * (n + 1) + after(rank, h)[active]
        by = np.argsort(keys, kind="stable")
        active, keys = active[by], keys[by]
        h *= 2
    array = np.empty(n, np.int64)
    array[rank] = np.arange(n)
    return codes, array, rank


def common_prefixes(codes: np.ndarray, array: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Length each suffix shares with the one before it in the array, by text place.

    Kasai: where a suffix and its neighbour are preceded by equal symbols, the
    length is one less than at the place before. Only the others are compared.
    """
    n = len(codes)
    before = np.where(rank > 0, array[rank - 1], -1)
    place = np.arange(n)
    fresh = (place == 0) | (before <= 0) | (codes[place - 1] != codes[before - 1])
    # A neighbour of the place before must be the one that moves along.
    fresh[1:] |= before[1:] != before[:-1] + 1
    at = np.flatnonzero(fresh)
    shared, open_ = np.zeros(len(at), np.int64), np.flatnonzero(before[at] >= 0)
    while len(open_):
        a, b = at[open_] + shared[open_], before[at[open_]] + shared[open_]
        inside = (a < n) & (b < n)
        open_ = open_[inside][codes[a[inside]] == codes[b[inside]]]
        shared[open_] += 1
    last = np.maximum.accumulate(np.where(fresh, np.cumsum(fresh) - 1, 0))
    return shared[last] - (place - at[last])
