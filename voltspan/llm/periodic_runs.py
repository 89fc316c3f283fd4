"""Stretches of a text that repeat the same words over and over.

A run of period q is a longest stretch in which every word equals the one q places on,
and which holds its period at least twice. Periods are dealt with by octaves. In each
octave a document is cut into overlapping tiles as long as its periods ask for, so that
long documents spread over tasks. A tile is solved around one boundary by Z-functions,
which give for every distance how far the words agree from the boundary on and back from
it. What tiles find of the same period is then stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.llm.columns import texts
from voltspan.session import materialize

MIN_WORDS = 12
GROUP_WORDS = 1 << 18  # words of several documents searched for repeats at once
TILE_FIELDS = "id long, digest long, octave int, lowest int, start long, boundary int, words array<int>"
RUNS = "array<struct<start:long,period:long,length:long>>"
FRAGMENT_FIELDS = "id long, digest long, period long, start long, stop long, begins boolean, ends boolean"


def z_function(words: Sequence[int]) -> list[int]:
    """For every place, how many words from there on agree with the beginning (0 for the first place)."""
    n = len(words)
    agree = [0] * n
    left = right = 0
    for i in range(1, n):
        length = min(agree[i - left], right - i) if i < right else 0
        if i + length >= right:
            while i + length < n and words[length] == words[i + length]:
                length += 1
            left, right = i, i + length
        agree[i] = length
    return agree


def tile_matches(words: list[int], boundary: int, octave: int, lowest: int, min_words: int) -> list[tuple]:
    """Stretches around ``boundary`` whose words equal those a period on, cut at an octave's length on both sides.

    Each is (period, start, stop, whether it is known to begin there, whether it is known
    to end there). Covers periods from ``lowest`` to below twice the octave. Stretches too
    short for a run are left out, and most of those whose run has a smaller period.
    """
    after = words[boundary:]
    ahead = z_function(after)
    periods = [q for q in range(lowest, min(2 * octave, len(after))) if ahead[q]]
    smaller = next((p for p in range(1, len(after)) if ahead[p] >= p), None)
    if smaller:
        # Where both periods hold for as long as their sum, the run has a common divisor of them as its period.
        periods = [q for q in periods if q <= smaller or min(smaller + ahead[smaller], q + ahead[q]) < smaller + q]
    if not periods:
        return []
    reach = min(2 * octave, len(after))
    before = words[:boundary][::-1]
    behind = z_function([*before, -1, *words[: boundary + reach][::-1]])[boundary + 1 :]
    found = []
    for q in periods:
        left, right = min(behind[reach - q], octave), min(ahead[q], octave)
        if octave in (left, right) or left + right >= max(q, min_words - q):
            found.append((q, boundary - left, boundary + right, left < octave, ahead[q] <= octave))
    return found


def _named(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every pair of numbers, equal for equal pairs, and the places in order of it."""
    pairs = a * (int(b.max()) + 1) + b
    order = np.argsort(pairs, kind="stable")
    ordered = pairs[order]
    names = np.empty(len(pairs), dtype="i8")
    names[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
    return names, order


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    """The value ``by`` places on, or the last one."""
    return values[np.minimum(np.arange(len(values)) + by, len(values) - 1)]


def _followed(names: np.ndarray, order: np.ndarray, places: np.ndarray, lowest: int, octave: int) -> np.ndarray:
    """Whether the sequence named at each place occurs again, at a distance that is a period of the octave."""
    n = len(names)
    keys = names[order] * n + order
    at = np.searchsorted(keys, names[places] * n + np.minimum(places + lowest, n - 1))
    following = keys[np.minimum(at, n - 1)]
    # The last place of all stands in for those beyond it, so the distance is checked on both sides.
    distance = following - names[places] * n - places
    return (at < n) & (distance >= lowest) & (distance < 2 * octave)


def _joined(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all documents as numbers, and the document that each belongs to.

    Every document ends with a number that occurs nowhere else, so no repeat spans two.
    """
    lengths = np.array([len(words) for words in documents], dtype="i8")
    flat = pa.array([word for words in documents for word in words], pa.binary()).dictionary_encode()
    stops = np.cumsum(lengths + 1)
    words = np.empty(int(stops[-1]), dtype="i8")
    ends = np.zeros(len(words), dtype=bool)
    ends[stops - 1] = True
    words[~ends] = flat.indices.to_numpy()
    words[ends] = len(flat.dictionary) + np.arange(len(documents))
    return words, np.repeat(np.arange(len(documents)), lengths + 1)


def repeating(documents: list[list[bytes]], min_words: int) -> np.ndarray:
    """Which documents hold some sequence of half of ``min_words`` words twice; all with a run do.

    Sequences are compared by hash, so a few others can be among them.
    """
    words, owner = _joined(documents)
    hashes = np.zeros(len(words), dtype="u8")
    for i in range(min_words // 2):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + _shifted(words, i).view("u8") + np.uint64(1)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x94D049BB133111EB)
    low = np.uint64(GROUP_WORDS - 1)
    keys = np.sort(hashes & ~low | owner.astype("u8"))
    found = np.zeros(len(documents), dtype=bool)
    found[(keys[1:][keys[1:] == keys[:-1]] & low).astype("i8")] = True
    return found


def document_tiles(documents: list[list[bytes]], min_words: int) -> Iterator[tuple[int, int, int, int, int, np.ndarray]]:
    """(document, octave, lowest period, start, boundary, words) of every tile that can hold part of a run.

    A run's words agree with those a period on for at least an octave's length, so they do
    at some multiple of it, and half an octave's words next to that place occur again
    a period on. Other tiles are left out, and so are documents without such repeats.
    """
    words, owner = _joined(documents)
    lengths = np.array([len(own) for own in documents], dtype="i8")
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths + 1) - lengths - 1, lengths + 1)

    octave, lowest = min_words // 2, 1
    sequence = octave // 2
    names, order = words, np.argsort(words, kind="stable")
    for i in range(1, sequence):
        names, order = _named(names, _shifted(words, i))
    while True:
        again = (names[order][1:] == names[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        repeating = np.zeros(len(documents), dtype=bool)
        repeating[owner[order][1:][again]] = True
        stay = repeating[owner]
        if not stay.all():
            moved = np.cumsum(stay) - 1
            order = moved[order[stay[order]]]
            words, names, owner, place = words[stay], names[stay], owner[stay], place[stay]
        if not len(words):
            return
        bounds = np.arange(0, len(words), octave)
        near = _followed(names, order, bounds, lowest, octave)
        near |= _followed(names, order, np.maximum(bounds - sequence, 0), lowest, octave)
        for c in bounds[near].tolist():
            begin = c - min(octave, int(place[c]))
            stop = min(c + 3 * octave, c + int(lengths[owner[c]] - place[c]))
            if stop > c:
                yield int(owner[c]), octave, lowest, int(place[begin]), c - begin, words[begin:stop]
        # Sequences twice as long: each name is paired with the one that follows its sequence.
        names, order = _named(names, _shifted(names, sequence))
        octave, sequence = 2 * octave, 2 * sequence
        lowest = octave


def _grouped(texts: Iterator[str]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of documents with ``GROUP_WORDS`` words or little more."""
    group, size = [], 0
    for text in texts:
        group.append(text.encode().split())
        size += len(group[-1]) + 1
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _chosen(docs: DataFrame, min_words: int, repeats: bool) -> DataFrame:
    """The documents that may have runs, or the others."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = _grouped(t.as_py() for t in batch.column("text"))
            found = [repeating(group, min_words) for group in groups]
            if found:
                yield batch.filter(pa.array(np.concatenate(found) == repeats))

    return docs.mapInArrow(choose, docs.schema)


def _tiles(docs: DataFrame, min_words: int) -> DataFrame:
    schema = pa.schema([("id", "i8"), ("digest", "i8"), ("octave", "i4"), ("lowest", "i4"), ("start", "i8"), ("boundary", "i4"), ("words", pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = batch.column("id").to_pylist(), batch.column("digest").to_pylist()
            first = 0
            for group in _grouped(t.as_py() for t in batch.column("text")):
                rows = []
                for doc, *tile, words in document_tiles(group, min_words):
                    rows.append((ids[first + doc], digests[first + doc], *tile, words.astype("i4")))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                first += len(group)

    return docs.mapInArrow(cut, TILE_FIELDS)


def _fragments(tiles: DataFrame, min_words: int) -> DataFrame:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                found = tile_matches(row["words"], row["boundary"], row["octave"], row["lowest"], min_words)
                rows += [(row["id"], row["digest"], q, row["start"] + a, row["start"] + b, *known) for q, a, b, *known in found]
            columns = np.array(rows, dtype="i8").reshape(-1, 7).T
            arrays = [pa.array(c) for c in columns[:5]] + [pa.array(c.astype(bool)) for c in columns[5:]]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "digest", "period", "start", "stop", "begins", "ends"])

    return tiles.mapInArrow(solve, FRAGMENT_FIELDS)


def _stitched(fragments: DataFrame, min_words: int) -> DataFrame:
    """All runs of each document, in ``runs``, from the fragments of their agreeing stretches."""
    series = ["id", "digest", "period"]
    known = fragments.groupBy(*series, "start").agg(F.max(F.struct("stop", "ends")).alias("end"), F.max("begins").alias("begins"))
    known = known.select(*series, "start", "begins", "end.*")
    in_order = Window.partitionBy(*series).orderBy("start")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = known.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
    numbered = opened.withColumn("stretch", F.sum("opens").over(in_order))
    whole = numbered.groupBy(*series, "stretch").agg(F.min_by("begins", "start").alias("begins"), F.min("start").alias("start"), F.max(F.struct("stop", "ends")).alias("end"))
    # Where tiles left out a stretch that has a smaller period, what remains of it lacks an end.
    whole = whole.filter("begins AND end.ends").select(*series, "start", "end.stop")
    long = whole.filter(F.col("stop") - F.col("start") >= F.greatest("period", min_words - F.col("period")))
    length = (F.col("stop") - F.col("start") + F.col("period")).alias("length")
    # The same stretch also repeats at multiples of its period.
    runs = long.select("id", "digest", "start", length, "period").groupBy("id", "digest", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _without_repeats(text: str, runs: list[dict] | None) -> str:
    words = text.encode().split()
    if runs:
        change = np.zeros(len(words) + 1, dtype="i8")
        for run in runs:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists all runs of at least ``min_words`` words and two periods as (start,
    period, length), counted in words from 0, sorted. ``period`` is the smallest one.
    ``collapsed`` is the text without the words that any run repeats, joined by single
    spaces. Words are parted by ASCII white space. Null and empty texts have no runs and an
    empty ``collapsed``. Rows may share an id or lack one.
    """
    if min_words < 4:
        raise ValueError("min_words must be 4 or more")
    # Rows that share id and text have the same runs; a missing id needs no number of its own.
    keyed = texts(docs).select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("digest"), "text")
    # Only texts with repeats are stored and shuffled.
    some = materialize(_chosen(keyed, min_words, True), "repeating-texts")
    # Dealt by place too, so that a long document's tiles spread; a fixed number of tasks, as tiles are small but take long.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = _tiles(some.select("id", "digest", "text"), min_words).repartition(tasks, "id", "octave", "start")
    found = some.join(_stitched(_fragments(tiles, min_words), min_words), ["id", "digest"], "left")
    rows = found.select("doc_id", "text", "runs").unionByName(_chosen(keyed, min_words, False).select("doc_id", "text", F.lit(None).cast(RUNS).alias("runs")))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_without_repeats(t.as_py(), r.as_py()) for t, r in zip(batch.column("text"), batch.column("runs"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])

    collapsed = rows.mapInArrow(collapse, f"doc_id long, runs {RUNS}, collapsed string")
    return collapsed.withColumn("runs", F.coalesce("runs", F.array().cast(RUNS)))
