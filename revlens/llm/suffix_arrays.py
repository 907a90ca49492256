"""Suffix arrays and common prefixes of byte arrays, in NumPy."""

from __future__ import annotations

import numpy as np

# Positions that one lane of the common-prefix scan walks through.
LANE = 512


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes, in sorted order.

    Larsson and Sadakane's refinement: suffixes are grouped by their first
    bytes, seven at first, and each round splits the groups by the group of the
    suffix ``h`` bytes further on, which doubles ``h``.  A group of one is
    finished and takes no part in later rounds.  Places take 32 bits each.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(7, np.uint8)])
    first = np.zeros(n, np.uint64)
    for k in range(7):
        first = (first << np.uint64(8)) | padded[k:n + k]
    # The eighth byte tells the text's end from zero bytes.
    first = (first << np.uint64(8)) | np.minimum(np.arange(n, 0, -1), 7).astype(np.uint64)
    order = np.argsort(first).astype(np.int32)
    first = first[order]
    head = np.ones(n + 1, bool)  # whether a new group begins, in sorted order
    head[1:n] = first[1:] != first[:-1]
    del first
    group = np.maximum.accumulate(np.where(head[:n], np.arange(n, dtype=np.int32), np.int32(0)))
    rank = np.empty(n, np.int32)
    rank[order] = group
    h = 7
    while len(open_ := np.flatnonzero(~(head[:n] & head[1:]))):
        suffixes = order[open_]
        ahead = suffixes + h
        follow = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = group[open_].astype(np.int64) * (n + 1) + follow
        within = np.argsort(key)
        key = key[within]
        order[open_] = suffixes[within]
        head[open_[1:]] = key[1:] != key[:-1]
        group[open_] = np.maximum.accumulate(np.where(head[open_], open_, 0)).astype(np.int32)
        rank[order[open_]] = group[open_]
        h *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in sorted order, the bytes it shares with the one before it, up to ``most``.

    Kasai's scan goes through the text in its own order: the next suffix shares
    at most one byte less with its neighbour than the last one did.  Many
    stretches of the text are scanned side by side.
    """
    n = len(text)
    before = np.empty(n, np.int32)
    before[order[1:]] = order[:-1]
    before[order[0]] = n
    padded = np.concatenate([text.astype(np.int16), np.arange(-1, -2 - most, -1, dtype=np.int16)])
    shared = np.zeros(n, np.int32)
    at = np.arange(0, n, LANE)
    end = np.minimum(at + LANE, n)
    h = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        grows = (h < most) & (padded[at + h] == padded[np.minimum(other + h, n + most)]) & (np.maximum(at, other) + h < n)
        stays = ~grows
        shared[at[stays]] = h[stays]
        h = np.where(grows, h + 1, np.maximum(h - 1, 0))
        at = at + stays
        going = at < end
        if not going.all():
            at, end, h = at[going], end[going], h[going]
    return shared[order]


def later_windows(text: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the flagged ``size``-byte windows also start earlier among them, and the others in sorted order.

    Returns a flag for each position of the text, and the starts of the
    distinct windows' first occurrences, sorted by content.
    """
    n = len(text)
    order = suffix_array(text)
    shared = common_prefixes(text, order, size)
    kept = starts[order]
    # Suffixes between two windows of a class lie in the class too, so a break anywhere ends it.
    classes = np.cumsum(shared < size, dtype=np.int32)[kept]
    windows = order[kept]
    later = np.zeros(n, bool)
    if not len(windows):
        return later, windows
    firsts = np.flatnonzero(np.append(True, classes[1:] != classes[:-1]))
    earliest = np.minimum.reduceat(windows, firsts)
    later[windows] = True
    later[earliest] = False
    return later, earliest
