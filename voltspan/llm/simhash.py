"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints link when few bits differ. Candidates come from the pigeonring
principle: split the bits into segments on a ring; if the difference is within
budget, then from some segment on every chain of consecutive segments differs by no
more than its proportional share of the budget. The chains whose share is below one
bit must agree exactly and serve as the grouping key; the longer ones are checked
before the whole difference is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltspan.llm.columns import ROW, numbered, texts
from voltspan.operators.components import connected_components
from voltspan.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DIFFERENT_BITS = 2
HASH_SEED = 42
SEGMENTS = 16
BUCKET_ROWS = 1024  # larger buckets take the way of _crowded_links
COUNTED_AT_ONCE = 1 << 15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of their hashes.

    Words are runs of characters other than ASCII white space; A-Z are lower-cased. A
    text with fewer words than a shingle counts as one shingle, one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    n, digest = len(words) - k + 1, xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[k - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), dtype="<u8", count=n)
    counts = np.zeros(BITS, dtype="i8")
    for at in range(0, n, COUNTED_AT_ONCE):
        some = hashes[at : at + COUNTED_AT_ONCE]
        counts += np.unpackbits(some.view("u1"), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype="i4")
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *more: str) -> DataFrame:
    """``doc_id``, further columns of longs, and ``bits`` (the fingerprint as a signed long) of every document."""
    kept = ["doc_id", *more]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype="<u8")
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found.view("<i8"))], [*kept, "bits"])

    return texts(docs, *more).mapInArrow(compute, ", ".join(f"{name} long" for name in [*kept, "bits"]))


def _chain_keys(max_bits: int, segments: int) -> list[Column]:
    """For every first segment, the chain that must agree exactly, with the segment's number above it."""
    width = BITS // segments
    exact = width * (-(-segments // max_bits) - 1 if max_bits else segments)
    keys = []
    for i in range(segments):
        turned = F.shiftrightunsigned("bits", i * width).bitwiseOR(F.shiftleft("bits", BITS - i * width)) if i else F.col("bits")
        keys.append(F.struct(F.lit(i).cast("short").alias("first"), turned.bitwiseAND(F.lit((1 << min(exact, 62)) - 1)).alias("chain")))
    return keys


def bucket_links(bits: np.ndarray, first: int, max_bits: int, segments: int) -> np.ndarray:
    """For each fingerprint of a bucket, the place of the first one that it reaches by links within the bucket."""
    width = BITS // segments
    turn = np.uint64(first * width)
    turned = (bits >> turn) | (bits << np.uint64(BITS - first * width)) if first else bits
    differ = turned[:, None] ^ turned[None, :]
    linked = np.ones(differ.shape, dtype=bool)
    for budget in range(max_bits + 1):
        # The longest chain whose proportional share of the budget is still this number of bits.
        length = segments if budget == max_bits else -(-segments * (budget + 1) // max_bits) - 1
        mask = np.uint64((1 << length * width) - 1)
        linked &= np.bitwise_count(differ & mask) <= budget
    label = np.arange(len(bits))
    while True:
        least = np.where(linked, label[None, :], len(bits)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def _bucket_pairs(buckets: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Pairs (``a``, ``b``) that join what is linked within each bucket; at most one per member."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, "i8")], [np.zeros(0, "i8")]
            for first, members in zip(batch.column("first").to_pylist(), batch.column("members")):
                bits = members.values.to_numpy()
                label = bucket_links(bits.view("<u8"), first, max_bits, segments)
                moved = label != np.arange(len(bits))
                a.append(bits[moved])
                b.append(bits[label[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return buckets.select("first", "members").mapInArrow(compare, "a long, b long")


def _crowded_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Exact links between the fingerprints of crowded buckets, without comparing pairs.

    Fingerprints at most two bits apart share a value at most one bit from both. Each one
    is listed under the values around it; a value has at most 65 of them, all linked.
    """
    if max_bits != 2:
        raise NotImplementedError("crowded buckets are resolved for a distance of 2 bits")
    around = F.explode(F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(BITS)]))
    shared = crowded.select("bits", around.alias("value")).groupBy("value").agg(F.collect_list("bits").alias("near")).filter(F.size("near") > 1)
    return shared.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).filter("a <> b")


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_DIFFERENT_BITS, segments: int = SEGMENTS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Pairs (``a``, ``b``) of fingerprints whose components are those of all links within ``max_bits``.

    ``distinct`` has each fingerprint once, in ``bits``. Buckets beyond ``bucket_rows`` are
    never gathered; their members are linked by the values they share instead.
    """
    keys = distinct.select("bits", F.explode(F.array(*_chain_keys(max_bits, segments))).alias("key")).select("bits", "key.*")
    sizes = materialize(keys.groupBy("first", "chain").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "simhash-buckets")
    usual = keys.join(sizes.filter(F.col("n") <= bucket_rows), ["first", "chain"]).groupBy("first", "chain").agg(F.collect_list("bits").alias("members"))
    links = _bucket_pairs(usual, max_bits, segments)
    large = sizes.filter(F.col("n") > bucket_rows)
    if large.isEmpty():
        return links
    crowded = keys.join(large, ["first", "chain"], "left_semi").select("bits").distinct()
    return links.unionByName(_crowded_links(crowded, max_bits))


def _with_components(found: DataFrame, max_bits: int) -> DataFrame:
    """Stored fingerprints with their component: its ``root``, a fingerprint, and ``component_id``, its smallest ``doc_id``."""
    distinct = materialize(found.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("bits"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")), "root").select("bits", "root", "component_id")
    return found.join(named, "bits")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_DIFFERENT_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the document's own
    included. Copies share a fingerprint, so only distinct fingerprints are compared. A
    null text is empty; documents without words link to each other like any others. A row
    without ``doc_id`` gets a component, but never names one unless no member has an id.
    """
    found = _with_components(materialize(fingerprints(docs, shingle_words), "fingerprints"), max_bits)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_DIFFERENT_BITS) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest ``doc_id``, the first stored of those that share it.

    Rows without an id stand for a group only if no member has one. Columns stay.
    """
    rows = numbered(docs)
    found = _with_components(materialize(fingerprints(rows, shingle_words, ROW), "fingerprints"), max_bits)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min(ROW).alias(ROW))
    return rows.join(kept.select(ROW), ROW, "left_semi").select(docs.columns)
