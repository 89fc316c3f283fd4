"""Suffix arrays by induced sorting, for byte strings of a few megabytes.

Suffixes are classed as larger or smaller than their right neighbour. Those that are
smaller while their left neighbour isn't (leftmost-smaller ones) are sorted first, on a
reduced string of their own; the order of all others is induced from them in two linear
passes, one over the first characters upwards and one downwards. Each pass handles all
suffixes of a first character at a time, as arrays.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the next; the end is smaller than anything."""
    n = len(text)
    change = np.append(text[1:] != text[:-1], True)
    # The place where each run of equal characters ends decides for the whole run.
    last = np.minimum.accumulate(np.where(change, np.arange(n), n)[::-1])[::-1]
    return np.append(text, 0)[last + 1].astype("i8") > text[last] if n else np.zeros(0, bool)


def _induce(text: np.ndarray, smaller: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order (``first``)."""
    first = first.astype("i4")
    # Character and class together, as both are looked up for each suffix.
    packed = (text * 2 + smaller).astype("u2")

    def by_character(places: np.ndarray, own: np.ndarray) -> list[tuple[int, np.ndarray]]:
        order = np.argsort(own, kind="stable")
        own, places = own[order], places[order]
        cuts = np.flatnonzero(np.diff(own)) + 1
        return list(zip(own[np.append(0, cuts)].tolist(), np.split(places, cuts))) if len(own) else []

    def placed_before(batch: np.ndarray, wanted: bool) -> list[tuple[int, np.ndarray]]:
        """By first character, those suffixes one place before the batch that are of the wanted class."""
        before = batch[batch > 0] - np.int32(1)
        own = packed[before]
        fits = (own & 1) == wanted
        return by_character(before[fits], own[fits] >> 1)

    def sweep(characters, starting: dict[int, list[np.ndarray]], seeds: dict[int, np.ndarray], wanted: bool) -> dict[int, np.ndarray]:
        """The larger (or smaller) suffixes of each first character, in the order met."""
        done = {}
        for c in characters:
            waiting, met = starting.pop(c, []), []
            # What a batch puts before itself in the same bucket follows that batch.
            while waiting:
                batch = np.concatenate(waiting)
                met.append(batch)
                waiting = []
                for own, places in placed_before(batch, wanted):
                    (waiting if own == c else starting.setdefault(own, [])).append(places)
            done[c] = np.concatenate(met) if met else np.zeros(0, "i4")
            seed = seeds.get(c)
            if seed is not None and len(seed):
                for own, places in placed_before(seed, wanted):
                    starting.setdefault(own, []).append(places)
        return done

    used = np.flatnonzero(np.bincount(text)).tolist()
    # The last suffix is larger than the end of the text, which comes before everything.
    start = {int(text[-1]): [np.array([len(text) - 1], dtype="i4")]}
    larger = sweep(used, start, dict(by_character(first, text[first])), False)
    smaller_ones = sweep(used[::-1], {}, {c: p[::-1] for c, p in larger.items()}, True)
    return np.concatenate([part for c in used for part in (larger[c], smaller_ones[c][::-1])])


def _names(text: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Numbers for the leftmost-smaller substrings, from their order; equal ones share a number."""
    n = len(text)
    ends = np.append(starts[1:], n - 1)  # each ends where the next begins
    length = np.zeros(n, "i8")
    length[starts] = ends - starts + 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    open_, step = np.flatnonzero(same), 0
    while len(open_):
        equal = text[a[open_] + step] == text[b[open_] + step]
        same[open_[~equal]] = False
        step += 1
        open_ = open_[equal & (step < length[a[open_]])]
    # The last one runs into the end of the text and equals no other.
    same &= (a != starts[-1]) & (b != starts[-1])
    names = np.zeros(n, "i8")
    names[order] = np.append(0, np.cumsum(~same))
    return names[starts]


def _sort_reduced(names: np.ndarray) -> np.ndarray:
    """Suffix order of a reduced string.

    Small alphabets are sorted by induction again; large ones, where a bucket holds a few
    suffixes, by doubling the length compared.
    """
    m = len(names)
    if names.max() + 1 == m:
        return np.argsort(names)
    if names.max() < 1024 and m > 50_000:
        return suffix_array(names + 1)
    rank, step = names.astype("i8"), 1
    while True:
        key = (rank + 1) * (m + 2)
        key[: m - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(m, "i8")
        rank[order] = np.append(0, np.cumsum(np.diff(key[order]) > 0))
        if rank[order[-1]] == m - 1 or step >= m:
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (small positive integers), smallest suffix first."""
    text = text.astype("u2")
    if not len(text):
        return np.zeros(0, "i8")
    smaller = smaller_than_next(text)
    smaller[-1] = False
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(starts) > 1:
        # Any order of the starts sorts the substrings between them; their names then sort the suffixes.
        sorted_once = _induce(text, smaller, starts)
        is_start = np.zeros(len(text), bool)
        is_start[starts] = True
        names = _names(text, sorted_once[is_start[sorted_once]], starts)
        starts = starts[_sort_reduced(names)]
    return _induce(text, smaller, starts)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place of the text, the longest prefix (up to ``most``) its suffix shares with the one sorted before it."""
    n = len(text)
    shared = np.zeros(n, "i8")
    before = np.empty(n, "i8")
    before[order[1:]], before[order[0]] = order[:-1], n
    padded = np.concatenate([text.astype("u1"), np.zeros(most + 16, "u1")])
    words = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
    here = np.flatnonzero(before < n)
    while len(here):
        differ = words[here + shared[here]] ^ words[before[here] + shared[here]]
        # Equal bytes at the low end: set bits below the lowest differing one, by eights.
        low = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8
        shared[here] += np.where(differ == 0, 8, low)
        here = here[(differ == 0) & (shared[here] < most)]
    room = n - np.maximum(np.arange(n), np.where(before < n, before, 0))
    return np.minimum(np.minimum(shared, most), room)
