"""Suffix arrays of byte strings by induced sorting, in whole-array steps.

Suffixes are classified as larger (L) or smaller (S) than the one after them. An S
suffix after an L one is a leftmost-smaller one (LMS), and the text from one of
these to the next is its substring. Sorting the substrings and, recursively,
what follows them, orders the LMS suffixes; one pass over the buckets of first
bytes then induces the order of the L suffixes from them, and one pass back that
of the S suffixes. Each bucket is handled at once with numpy, so a pass is linear
and takes few steps for an alphabet of bytes.
"""

from __future__ import annotations

import numpy as np

NONE = np.empty(0, np.int32)


def _deal(chunks: list[list[np.ndarray]], at: np.ndarray, symbols: np.ndarray) -> None:
    """Appends positions to the lists of their symbols, in order."""
    if len(at):
        order = np.argsort(symbols, kind="stable")
        at, symbols = at[order], symbols[order]
        edges = np.flatnonzero(np.diff(symbols)) + 1
        for part, symbol in zip(np.split(at, edges), symbols[np.r_[0, edges]]):
            chunks[symbol].append(part)


def _grown(chunks: list[np.ndarray], text: np.ndarray, symbol: int) -> np.ndarray:
    """A bucket's positions, and those before them that have the same byte, however long the run."""
    found = [np.concatenate(chunks)] if chunks else [NONE]
    while len(found[-1]):
        before = found[-1] - 1
        found.append(before[(before >= 0) & (text[before] == symbol)])
    return np.concatenate(found)


def _induce(text: np.ndarray, lms: np.ndarray, symbols: int) -> np.ndarray:
    """The order of all suffixes, given the order of the LMS ones."""
    starts: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    _deal(starts, lms, text[lms])
    larger: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    for c in range(symbols):
        larger[c] = [_grown(larger[c], text, c)]
        before = np.concatenate(larger[c] + starts[c]) - 1
        before = before[before >= 0]
        before = before[text[before] > c]
        _deal(larger, before, text[before])
    smaller: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    smaller[0] = [np.array([len(text) - 1], np.int32)]
    for c in range(symbols - 1, -1, -1):
        smaller[c] = [_grown(smaller[c], text, c)]  # from the bucket's end
        before = np.concatenate([smaller[c][0], larger[c][0][::-1]]) - 1
        before = before[before >= 0]
        before = before[text[before] < c]
        _deal(smaller, before, text[before])
    return np.concatenate([x for c in range(symbols) for x in (larger[c][0], smaller[c][0][::-1])])


def _named(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A number for each LMS position, in text order: equal for equal substrings, and ascending with them."""
    size = np.diff(np.r_[lms, len(text) - 1]) + 1
    place = np.searchsorted(lms, order)
    a, b = order[:-1], order[1:]
    same = size[place[:-1]] == size[place[1:]]
    at, depth = np.flatnonzero(same), 0
    while len(at):
        off = text[a[at] + depth] != text[b[at] + depth]
        same[at[off]] = False
        depth += 1
        at = at[~off]
        at = at[size[place[at]] > depth]
    names = np.empty(len(lms), np.int64)
    names[place] = np.cumsum(np.r_[0, ~same])
    return names


def _sorted_names(names: np.ndarray) -> np.ndarray:
    """The order of a named text's suffixes.

    Suffixes with equal names are told apart by the names that follow, each
    recursion looking twice as far; those that stand alone are settled.
    """
    order = np.argsort(names)
    edge = np.flatnonzero(np.diff(names[order], prepend=-1))
    rank = np.empty(len(names) + 1, np.int64)  # where a suffix's equals begin
    size = np.diff(np.r_[edge, len(names)])
    rank[order], rank[-1] = np.repeat(edge, size), -1
    open_places = np.flatnonzero(np.repeat(size > 1, size))
    reach = 1
    while len(open_places):
        at = order[open_places]
        key = (rank[at] << 32) + rank[np.minimum(at + reach, len(names))] + 1
        turn = np.argsort(key)
        at, key = at[turn], key[turn]
        order[open_places] = at
        new = np.r_[True, key[1:] != key[:-1]]
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, len(key)])
        rank[at] = np.repeat(open_places[first], size)
        open_places = open_places[np.repeat(size > 1, size)]
        reach *= 2
    return order


def suffix_array(text: np.ndarray, symbols: int) -> np.ndarray:
    """Start positions of a text's suffixes in ascending order.

    ``text`` has whole numbers below ``symbols``; its last one must be 0 and the only 0.
    """
    if len(text) == 1:
        return np.zeros(1, np.int64)
    turn = np.flatnonzero(np.r_[text[1:] != text[:-1], True])  # a run of equal bytes is of its end's kind
    kind = np.r_[text[turn[:-1]] < text[turn[:-1] + 1], True]
    up = np.repeat(kind, np.diff(np.r_[-1, turn]))  # whether each suffix is smaller than the next
    lms = (np.flatnonzero(up[1:] & ~up[:-1]) + 1).astype(np.int32)
    first = _induce(text, lms, symbols)
    is_lms = np.zeros(len(text), bool)
    is_lms[lms] = True
    names = _named(text, lms, first[is_lms[first]])
    return _induce(text, lms[_sorted_names(names)], symbols)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position of the text, how much its suffix shares with the one sorted before it.

    In text order these numbers fall by at most one a step. Where both suffixes
    follow the same byte, it is exactly one, so only the others are compared.
    """
    before = np.empty(len(text), np.int32)
    before[order[1:]], before[order[0]] = order[:-1], -1
    known = before >= 0
    known[1:] &= (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    known[0] = False
    own = np.flatnonzero(~known)
    shared = np.zeros(len(text), np.int32)
    at = own[before[own] >= 0]
    depth = 0
    while len(at):
        at = at[text[at + depth] == text[before[at] + depth]]  # the last byte is the only 0, so no suffix ends first
        depth += 1
        shared[at] = depth
    last = np.maximum.accumulate(np.where(known, 0, np.arange(len(text))))
    return shared[last] - (np.arange(len(text)) - last)
