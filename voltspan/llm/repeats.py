"""Removing long passages that occur more than once, exactly and across all documents.

A repeated string of ``length`` bytes is found wherever it starts. Every such window has
an anchor: the place in its first bytes whose content hashes lowest. Equal windows have
equal anchors, so only anchors whose following bytes occur elsewhere matter. Where an
anchor's whole surroundings repeat, so do all its windows. What is left, mostly the
borders of repeated passages, is gathered by anchor into shards, and each shard's suffix
array and common prefixes say which windows occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.columns import texts
from voltspan.llm.suffix_array import common_prefixes, suffix_array
from voltspan.session import materialize

LENGTH = 400
REACH_SHARE = 0.8  # of a window's bytes among which its anchor is chosen
GRAM = 8
SHARD_BYTES = 4 << 20
CROWD = 2000  # surroundings of one anchor beyond which its windows are compared by digest
BETWEEN = b"\xff"  # no UTF-8 text holds this byte


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's place, and the first and last start of the windows it stands for."""
    windows = len(data) - length + 1
    if windows < 1:
        return (np.zeros(0, "i8"),) * 3
    reach = int(length * REACH_SHARE)
    count = windows + reach - 1
    grams = np.ndarray(count, dtype="<u8", buffer=data, strides=(1,))
    # The hash above the place: the least value is the first of the lowest hashes.
    low = (grams * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFFFFFFFF00000000) | np.arange(count, dtype="u8")
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    place = (low & np.uint64(0xFFFFFFFF)).astype("i8")
    first = np.append(0, np.flatnonzero(np.diff(place)) + 1)
    return place[first], first, np.append(first[1:], windows) - 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``core`` and ``around`` (hashes of what follows an anchor, and of all its windows), ``key`` of the text, ``lo``, ``hi``.

    A window holds the core and, on one side of it, at least half of its other bytes.
    ``left`` and ``right`` are hashes of the core with that half before or after it, null
    where no window of the anchor reaches so far.
    """
    core = length - int(length * REACH_SHARE) + 1
    half = -(-(length - core) // 2)
    names, kinds = ["core", "around", "key", "lo", "hi", "left", "right"], [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.int64()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch, columns = whole.slice(at, 1000), [[] for _ in names]
                for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                    data = text.as_buffer().to_pybytes()
                    place, lo, hi = (x.tolist() for x in anchors(data, length))
                    columns[0] += [_signed(digest(data[p : p + core])) for p in place]
                    columns[1] += [_signed(digest(data[a : b + length], p - a)) for p, a, b in zip(place, lo, hi)]
                    columns[2] += [key] * len(place)
                    columns[3] += lo
                    columns[4] += hi
                    columns[5] += [_signed(digest(data[p - half : p + core])) if a <= p - half else None for p, a in zip(place, lo)]
                    columns[6] += [_signed(digest(data[p : p + core + half])) if b + length >= p + core + half else None for p, b in zip(place, hi)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return docs.select("key", "text").mapInArrow(run, "core long, around long, key long, lo int, hi int, left long, right long")


def removed_runs(starts: list[tuple[int, int]], length: int) -> list[list[int]]:
    """Maximal runs of bytes covered by windows that start from ``lo`` to ``hi``."""
    runs: list[list[int]] = []
    for lo, hi in sorted(starts):
        if runs and lo <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], hi + length)
        else:
            runs.append([lo, hi + length])
    return runs


def _outcome(data: bytes, starts: list[tuple[int, int]], length: int) -> dict:
    runs, kept, at = removed_runs(starts, length), hashlib.sha256(), 0
    for start, stop in runs:
        kept.update(data[at:start])
        at = stop
    kept.update(data[at:])
    return {"n_bytes": len(data), "removed": [{"start": a, "stop": b} for a, b in runs], "kept_sha256": kept.hexdigest()}


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
OUTCOME = pa.struct([("n_bytes", pa.int64()), ("removed", RUNS), ("kept_sha256", pa.string())])
OUTCOME_SQL = "struct<n_bytes: bigint, removed: array<struct<start: bigint, stop: bigint>>, kept_sha256: string>"
PARTS = pa.list_(pa.struct([("core", pa.int64()), ("lo", pa.int32()), ("open", pa.bool_()), ("crowded", pa.bool_()), ("data", pa.binary())]))
PARTS_SQL = "array<struct<core: bigint, lo: int, open: boolean, crowded: boolean, data: binary>>"


def _pairs(spans: list[dict] | None) -> list[tuple[int, int]]:
    return [(s["lo"], s["hi"]) for s in spans or ()]


def _first_outcomes(docs: DataFrame, findings: DataFrame, length: int) -> DataFrame:
    """Each document's outcome where it is certain, else its text; and the surroundings to compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "key", "outcome", "data", "parts"]
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, outcomes, kept, parts = whole.slice(at, 500), [], [], []
                for text, done, seen in zip(batch.column("text"), batch.column("done").to_pylist(), batch.column("seen").to_pylist()):
                    data, seen = text.as_buffer().to_pybytes(), seen or ()
                    parts.append([{**s, "data": data[s["lo"] : s["hi"] + length]} for s in seen])
                    open_ = any(s["open"] for s in seen)
                    outcomes.append(None if open_ else _outcome(data, _pairs(done), length))
                    kept.append(data if open_ else None)
                columns = [batch.column("doc_id"), batch.column("key"), pa.array(outcomes, OUTCOME), pa.array(kept, pa.binary()), pa.array(parts, PARTS)]
                yield pa.RecordBatch.from_arrays([*columns, batch.column("done")], [*names, "done"])

    joined = docs.join(findings, "key", "left").select("doc_id", "key", "text", "done", "seen")
    schema = f"doc_id long, key long, outcome {OUTCOME_SQL}, data binary, parts {PARTS_SQL}, done array<struct<lo: int, hi: int>>"
    return materialize(joined.mapInArrow(run, schema), "repeats")


def shard_repeats(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each byte string, the places where a window starts that occurs elsewhere in them."""
    whole = np.frombuffer(BETWEEN.join(parts), "u1").astype("u2") + 1
    order = suffix_array(whole)
    shared = common_prefixes(whole - 1, order, length)
    twice = shared >= length
    # The suffix sorted before one that shares a window with it holds that window too.
    found = np.append(np.flatnonzero(twice), order[:-1][twice[order[1:]]])
    twice[found] = True
    firsts = np.cumsum([0] + [len(p) + 1 for p in parts])
    # Later starts would run into the next byte string.
    return [np.flatnonzero(twice[a : max(a, b - length)]) for a, b in zip(firsts[:-1], firsts[1:])]


def _compare_shards(parts: DataFrame, length: int) -> DataFrame:
    """``key``, ``lo`` and ``hi`` of window starts that repeat, from the suffix array of each shard."""

    def run(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table.column(c).to_pylist() for c in ("key", "lo", "open"))))
        out = []
        for (key, lo, open_), places in zip(rows, shard_repeats(table.column("data").to_pylist(), length)):
            if open_ and len(places):
                cuts = np.flatnonzero(np.diff(places) > 1)
                out += [(key, lo + a, lo + b) for a, b in zip(places[np.append(0, cuts + 1)].tolist(), places[np.append(cuts, -1)].tolist())]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, (pa.int64(), pa.int32(), pa.int32()))], ["key", "lo", "hi"])

    size = parts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    dealt = parts.withColumn("shard", F.pmod(F.xxhash64("core"), F.lit(shards)).cast("int")).repartition(shards, "shard")
    return dealt.groupBy("shard").applyInArrow(run, "key long, lo int, hi int")


def _compare_digests(parts: DataFrame, length: int) -> DataFrame:
    """The same for crowded anchors: a row per window, counted by digest, so that no task gathers them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch, rows = whole.slice(at, 500), []
                for key, lo, open_, data in zip(*(batch.column(c).to_pylist() for c in ("key", "lo", "open", "data"))):
                    rows += [(xxhash.xxh3_128_digest(data[i : i + length]), key if open_ else None, lo + i) for i in range(len(data) - length + 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.binary(), pa.int64(), pa.int32()))], ["window", "key", "lo"])

    windows = parts.select("key", "lo", "open", "data").mapInArrow(run, "window binary, key long, lo int")
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return windows.filter("key is not null").join(twice, "window", "left_semi").select("key", "lo", F.col("lo").alias("hi"))


def _half_alike(kinds: DataFrame) -> DataFrame:
    """The surroundings that agree with others on the core and half a window's other bytes before or after it.

    The rest can't share a window with any, so it needs no comparison.
    """
    halves = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("left").alias("half")), F.struct(F.lit(1).alias("side"), F.col("right").alias("half"))))
    sides = kinds.select("core", "around", halves.alias("h")).select("core", "around", "h.*").filter("half IS NOT NULL")
    shared = sides.groupBy("core", "side", "half").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    known = sides.join(shared, ["core", "side", "half"], "left_semi").select("core", "around").distinct()
    return materialize(kinds.join(known, ["core", "around"], "left_semi"), "half-alike")


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (runs of bytes) and ``kept_sha256`` of every document.

    A byte is removed if a string of ``length`` bytes that also starts elsewhere, in this or
    another document, covers it. A null text is empty; shorter texts lose nothing. Repeated
    rows count as documents, so they lose all that is long enough.
    """
    docs = texts(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    rows = materialize(anchor_rows(docs, length), "anchors")
    again = rows.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("core")
    rows = materialize(rows.join(again, "core", "left_semi"), "repeated-anchors")
    one = F.min(F.struct("key", "lo", "hi")).alias("one")
    kinds = materialize(rows.groupBy("core", "around").agg(F.count(F.lit(1)).alias("n"), one, F.first("left").alias("left"), F.first("right").alias("right")), "surroundings")
    certain = rows.join(kinds.filter("n > 1"), ["core", "around"], "left_semi").select("key", F.struct("lo", "hi").alias("done"))
    alike = _half_alike(kinds)
    mixed = alike.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 and least = 1")
    seen = alike.join(mixed, "core").select(
        F.col("one.key").alias("key"),
        F.struct("core", "one.lo", "one.hi", (F.col("n") == 1).alias("open"), (F.col("kinds") > CROWD).alias("crowded")).alias("seen"),
    )
    none = F.lit(None)
    findings = certain.withColumn("seen", none.cast(seen.schema["seen"].dataType)).unionByName(seen.withColumn("done", none.cast(certain.schema["done"].dataType)))
    findings = findings.groupBy("key").agg(F.collect_set("done").alias("done"), F.collect_list("seen").alias("seen"))
    first = _first_outcomes(docs, findings, length)

    parts = first.filter(F.size("parts") > 0).dropDuplicates(["key"]).select("key", F.explode("parts").alias("p")).select("key", "p.*")
    compared = _compare_shards(parts.filter("not crowded"), length).unionByName(_compare_digests(parts.filter("crowded"), length))
    compared = compared.groupBy("key").agg(F.collect_list(F.struct("lo", "hi")).alias("more"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(batch.column(c).to_pylist() for c in ("data", "done", "more")))
            outcomes = [_outcome(data, _pairs(done) + _pairs(more), length) for data, done, more in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(outcomes, OUTCOME)], ["doc_id", "outcome"])

    open_ = first.filter("outcome is null").select("key", "doc_id", "data", "done").join(compared, "key", "left")
    rest = open_.select("doc_id", "data", "done", "more").mapInArrow(finish, f"doc_id long, outcome {OUTCOME_SQL}")
    return first.filter("outcome is not null").select("doc_id", "outcome").unionByName(rest).select("doc_id", "outcome.*")
