"""Benchmark passages in documents, found within an edit distance.

A random walk embeds strings so that a small edit distance becomes a small Hamming
distance: at each step a random bit of (step, character) says whether to move on in the
string or to stay. Item-sized windows of the documents and the items then meet where a
few sampled places of their walks agree; enough repetitions find a passage at the
largest allowed distance with the target recall. What meets is verified by its exact
edit distance.

Windows that share too few short byte strings with the items to be within the distance
are not embedded; that test loses nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.columns import texts

EDIT_SHARE = 0.08  # edits allowed, as a share of the item's length
GRAM = 8
SPARE_BITS = 6  # of a table of byte strings, beyond those that number them
SHORT_ITEM = 32  # bytes; shorter items are found by a piece that no edit touches
LENGTH_STEP = 32  # items whose lengths round up to the same multiple share a window size
STRIDE = 6  # bytes between windows; the walk makes up for the rest
WALKS = 4
SAMPLED = 4  # places; what they read makes a 32-bit key
WALK_AGREES = 0.55  # least share of equal places expected of walks at the largest distance
RECALL = 0.97
CHUNK = 1 << 21
ITEM_BYTES = 8 << 20  # of items sent to the tasks at once
GAP = b"\x00" * GRAM


def normalized(text: str) -> bytes:
    """UTF-8 with A-Z in lower case and single spaces for white space."""
    return b" ".join(text.encode("utf-8", "replace").lower().split())


def closest_edit(pattern: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to a part of ``text``, and where that part ends (bit-parallel)."""
    n = len(pattern)
    full, top = (1 << n) - 1, 1 << (n - 1)
    masks: dict[int, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, score, best = full, 0, n, (n, 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(across | up) & full, up & across
        score += bool(more & top) - bool(less & top)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(same | down | more) & full, more & (same | down)
        if score < best[0]:
            best = (score, end)
    return best


def window_starts(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Every STRIDE-th byte of each text, and all of its first ones, before which no window can start."""
    each = -(-sizes // STRIDE)
    regular = np.repeat(firsts - STRIDE * (np.cumsum(each) - each), each) + STRIDE * np.arange(each.sum())
    return np.concatenate([regular, (firsts[:, None] + np.arange(1, STRIDE)).ravel()])


class LeakFinder:
    """Finds passages of some items (``item_id``, text) in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE, seed: int = 42):
        self.edit_share = edit_share
        clean = sorted({(i, normalized(t or "")) for i, t in items} - {(i, b"") for i, _ in items}, key=lambda x: (x[1], x[0] is None, x[0]))
        self.short = [(i, t) for i, t in clean if len(t) < SHORT_ITEM]
        self.items = [(i, t) for i, t in clean if len(t) >= SHORT_ITEM]
        self.sizes: dict[int, list[int]] = {}
        for k, (_, t) in enumerate(self.items):
            self.sizes.setdefault(-(-len(t) // LENGTH_STEP) * LENGTH_STEP, []).append(k)
        self.own = [np.unique(self._hashed(t)) for _, t in self.items]
        self.grams = {size: self._grams([self.items[k][1] for k in of]) for size, of in self.sizes.items()}
        rng = np.random.default_rng(seed)
        # Samplings needed so that one agrees throughout with the target probability.
        self.samplings = math.ceil(math.log(1 - RECALL) / math.log(1 - WALK_AGREES**SAMPLED))
        longest = 3 * max(self.sizes, default=1)
        self.moves = rng.integers(0, 2, size=(WALKS, longest, 256), dtype="u1")
        self.tables = {size: self._table(size, of, rng) for size, of in self.sizes.items()}

    def _hashed(self, data: bytes) -> np.ndarray:
        """A hash of the byte string at each place, in its upper bits."""
        if len(data) < GRAM:
            return np.zeros(0, "<u8")
        return np.ndarray(len(data) - GRAM + 1, dtype="<u8", buffer=data, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)

    def _grams(self, items: list[bytes]) -> tuple[np.uint64, np.ndarray]:
        """Which byte strings some items hold: a table, and how far to shift a hash to look it up."""
        bits = max(16, sum(map(len, items)).bit_length() + SPARE_BITS)
        table = np.zeros(1 << bits, dtype=bool)
        for item in items:
            table[self._hashed(item) >> np.uint64(64 - bits)] = True
        return np.uint64(64 - bits), table

    def allowed(self, item: bytes) -> int:
        return int(self.edit_share * len(item))

    def _needed(self, item: bytes) -> int:
        """Byte strings that a passage within the allowed distance still shares with the item."""
        return max(1, len(item) - GRAM + 1 - GRAM * self.allowed(item))

    def _walk(self, text: np.ndarray, starts: np.ndarray, length: int, walk: int, places: np.ndarray) -> np.ndarray:
        """What the walk reads at the wanted places, for windows of ``length`` at ``starts``."""
        at, stop = starts.copy(), int(places.max()) + 1
        out, wanted = np.zeros((len(starts), stop), dtype="u1"), self.moves[walk]
        for step in range(stop):
            seen = text[at]
            out[:, step] = seen
            at += wanted[step][seen]
        return out[:, places]

    def _table(self, size: int, of: list[int], rng: np.random.Generator) -> tuple[list[np.ndarray], dict]:
        """Places sampled for each walk, and the items under what their walks read there."""
        shortest = min(len(self.items[k][1]) for k in of)
        # Walks stay within the shortest item of the size on average: two steps a character.
        each = -(-self.samplings // WALKS)
        places = [rng.integers(0, 2 * shortest - GRAM, size=each * SAMPLED) for _ in range(WALKS)]
        found: dict[tuple[int, int], dict[int, list[int]]] = {}
        for k in of:
            text = np.frombuffer(self.items[k][1] + b"\x00" * (3 * size), dtype="u1")
            for w in range(WALKS):
                read = self._walk(text, np.zeros(1, "i8"), size, w, places[w]).reshape(each, SAMPLED)
                for r in range(each):
                    found.setdefault((w, r), {}).setdefault(int.from_bytes(read[r].tobytes(), "little"), []).append(k)
        return places, {at: (np.fromiter(keys, "<u4"), keys) for at, keys in found.items()}

    def find(self, given: list[str]) -> list[tuple[int, int, int, str]]:
        """``(place in given, item_id, edits, passage)`` for each text and item in it."""
        out, held, size = [], [], 0
        for n, text in enumerate(given):
            held.append((n, normalized(text or "")))
            size += len(held[-1][1])
            if size >= CHUNK:
                out += self._find(held)
                held, size = [], 0
        return out + self._find(held) if held else out

    def _find(self, held: list[tuple[int, bytes]]) -> list[tuple[int, int, int, str]]:
        found = {(n, i): met for i, t in self.short for n, text in held if (met := self._short(t, text))}
        if self.items:
            pad = GAP * (3 * max(self.sizes) // GRAM + 1)
            whole = GAP.join(t for _, t in held) + pad
            firsts = np.cumsum([0] + [len(t) + GRAM for _, t in held])
            self._search(held, whole, firsts, found)
        return [(n, i, edits, passage) for (n, i), (edits, passage) in found.items()]

    def _short(self, item: bytes, text: bytes) -> tuple[int, str] | None:
        """Edits and passage of the closest match within the distance. One more piece than edits leaves a piece as it is."""
        if item in text:
            return 0, item.decode("utf-8", "replace")
        allowed = self.allowed(item)
        ends = [len(item) * p // (allowed + 1) for p in range(allowed + 2)]
        best = None
        for begin, end in zip(ends, ends[1:]) if allowed else []:
            at = text.find(item[begin:end])
            while at >= 0:
                part = text[max(0, at - begin - allowed) : at - begin + len(item) + allowed]
                edits, last = closest_edit(item, part)
                if edits <= allowed and (best is None or edits < best[0]):
                    best = edits, part[max(0, last - len(item)) : last].decode("utf-8", "replace")
                at = text.find(item[begin:end], at + 1)
        return best

    def _search(self, held: list[tuple[int, bytes]], whole: bytes, firsts: np.ndarray, found: dict) -> None:
        text, hashed = np.frombuffer(whole, dtype="u1"), self._hashed(whole)
        every = window_starts(firsts[:-1], np.diff(firsts) - GRAM)
        for size, of in self.sizes.items():
            shift, grams = self.grams[size]
            hits = np.concatenate([np.zeros(1, "i4"), np.cumsum(grams[hashed >> shift], dtype="i4")])
            width = size + int(self.edit_share * size) + STRIDE
            enough = min(self._needed(self.items[k][1]) for k in of)
            starts = every[hits[every + width] - hits[every] >= enough]
            places, table = self.tables[size]
            met: dict[tuple[int, int], list[int]] = {}
            for at in range(0, len(starts), 1 << 14):
                some = starts[at : at + (1 << 14)]
                owner = np.searchsorted(firsts, some, side="right") - 1
                for w in range(WALKS):
                    read = self._walk(text, some, size, w, places[w]).reshape(len(some), -1, SAMPLED)
                    for r in range(read.shape[1]):
                        keys = np.ascontiguousarray(read[:, r]).view("<u4").ravel()
                        own, of_key = table[w, r]
                        for i in np.flatnonzero(np.isin(keys, own)).tolist():
                            for k in of_key[int(keys[i])]:
                                met.setdefault((int(owner[i]), k), []).append(int(some[i]))
            for (n, k), windows in met.items():
                self._verify(held[n][0], k, whole[firsts[n] : firsts[n + 1] - GRAM], sorted({s - int(firsts[n]) for s in windows}), found)

    def _verify(self, n: int, k: int, text: bytes, windows: list[int], found: dict) -> None:
        """Record the item if the text around some window holds it within the allowed distance."""
        item_id, item = self.items[k]
        if (at := text.find(item)) >= 0:
            found[n, item_id] = 0, text[at : at + len(item)].decode("utf-8", "replace")
            return
        allowed, done = self.allowed(item), -1
        for start in windows:
            if start <= done:
                continue
            begin = max(0, start - allowed - STRIDE)
            done = start + len(item) // 2
            part = text[begin : done + len(item) + 2 * allowed + STRIDE]
            if np.isin(self._hashed(part), self.own[k]).sum() < self._needed(item):
                continue
            edits, end = closest_edit(item, part)
            if edits <= allowed and edits < found.get((n, item_id), (allowed + 1,))[0]:
                found[n, item_id] = edits, part[max(0, end - len(item)) : end].decode("utf-8", "replace")


def _item_groups(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in groups of about ITEM_BYTES, each small enough to send to every task."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // ITEM_BYTES)
    for g in range(groups):
        yield [tuple(r) for r in rows.filter(F.pmod(F.xxhash64("text"), F.lit(groups)) == g).collect()]


def find_leaks(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``passage`` for each document and benchmark item found in it.

    Letter case and white space don't count as edits. Whole texts are searched. Null or
    empty texts and items match nothing; without items the result is empty.
    """

    def search(group: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = LeakFinder(group, edit_share)
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[n], item, edits, passage) for n, item, edits, passage in finder.find(batch.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, kinds)], ["doc_id", "item_id", "edits", "passage"])

        return texts(docs).mapInArrow(run, schema)

    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string()]
    schema = "doc_id long, item_id long, edits int, passage string"
    found = None
    for group in _item_groups(items):
        found = search(group) if found is None else found.unionByName(search(group))
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents that hold no passage of a benchmark item, as they are."""

    def without(group: list[tuple[int, str]]):
        finder: list[LeakFinder] = []

        def clean(text: pd.Series) -> pd.Series:
            if not finder:
                finder.append(LeakFinder(group, edit_share))
            leaks = {n for n, *_ in finder[0].find(text.tolist())}
            return pd.Series([n not in leaks for n in range(len(text))], dtype="bool")

        return F.pandas_udf(clean, "boolean")

    for group in _item_groups(items):
        docs = docs.filter(without(group)(F.col("text").cast("string")))
    return docs
