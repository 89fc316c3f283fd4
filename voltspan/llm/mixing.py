"""Mixing sources of documents to target weights.

The words of each source are lined up and packed into blocks of fixed length. The
output is a number of shards; each one draws how many blocks every source gives it,
multinomially from what is left of the sources' targets. A source's draws are numbered,
and a pseudorandom permutation of its block indexes, a new one for every pass over the
source, says which block each number takes. The blocks are then joined by index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltspan.llm.columns import ROW, numbered, texts
from voltspan.llm.ordering import running_total
from voltspan.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHARDS_A_TASK = 64
FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixPlan:
    """How to mix: ``weights`` go to the sources in order, again and again."""

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    share: float = 1.5  # words to take, as a share of all words
    most: int = 2  # times that a document may be taken
    block_words: int = 256  # fewer in sources too small for least_blocks of them
    least_blocks: int = 100
    shard_blocks: int = 4096
    seed: int = 42


def _source_order(source: str = "source") -> list[Column]:
    return [F.col(source).isNull(), F.col(source)]


def source_targets(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``rank`` (by code point, null last) and ``target``.

    Targets are in proportion to the weights, but stop at ``most`` times the size; what that
    leaves goes to the other sources by weight. That is one common level: each source gets
    its weight times the level, or its limit if that is less. Every round of the search is
    one aggregate over the sources, until no more of them reach their limit.
    """
    ranked = running_total(sources.withColumn("one", F.lit(1)), "one", _source_order(), "rank").drop("one")
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    ranked = materialize(ranked.withColumn("weight", F.element_at(weights, (F.col("rank") % len(plan.weights) + 1).cast("int"))), "sources")
    limit = F.col("source_size") * F.lit(float(plan.most))
    totals = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    wanted, level, full = plan.share * (totals[0] or 0), 0.0, -1
    free, used = totals[1] or 1.0, 0.0
    while True:
        level = (wanted - used) / free
        reached = limit <= F.col("weight") * F.lit(level)
        now = ranked.agg(F.count_if(reached), F.sum(F.when(reached, limit)), F.sum(F.when(~reached, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, used, free = now[0], now[1] or 0.0, now[2]
    if not now[2]:
        return ranked.withColumn("target", limit)
    return ranked.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. n - 1 takes each index: a Feistel network, walked on while outside."""
    half = max(1, (int(n - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 62, size=FEISTEL_ROUNDS, dtype="u8") | np.uint64(1)
    out = index.astype("u8")
    walk = np.arange(len(out))
    while len(walk):
        left, right = out[walk] >> np.uint64(half), out[walk] & mask
        for k in keys:
            mixed = (right + np.uint64(1)) * k
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[walk] = (left << np.uint64(half)) | right
        walk = walk[out[walk] >= n]
    return out.astype("i8")


def draw_counts(left: np.ndarray, blocks: int, rng: np.random.Generator) -> np.ndarray:
    """Multinomial counts per source of ``blocks`` draws, none above what is ``left`` of the source."""
    drawn = np.zeros_like(left)
    while blocks:
        rest = left - drawn
        more = np.minimum(rng.multinomial(blocks, rest / rest.sum()), rest)
        drawn += more
        blocks -= int(more.sum())
    return drawn


def shard_blocks(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """The blocks of every output shard: ``shard``, ``place``, ``rank`` of the source, ``pass``, ``block``.

    The Spark driver deals the sources' totals (one row per source) to groups of shards; the
    tasks deal each group's on to its shards and look up the blocks.
    """
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long")
    rows = sources.filter("blocks > 0").select("rank", "blocks", slots.alias("slots")).orderBy("rank").collect()
    ranks, blocks = [r["rank"] for r in rows], [r["blocks"] for r in rows]
    left = np.array([r["slots"] for r in rows], dtype="i8")
    taken, groups, size = np.zeros_like(left), [], plan.shard_blocks * SHARDS_A_TASK
    while left.sum():
        drawn = draw_counts(left, int(min(size, left.sum())), np.random.default_rng([plan.seed, len(groups)]))
        groups.append((len(groups), drawn.tolist(), taken.tolist()))
        left, taken = left - drawn, taken + drawn

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, drawn, first in (row for f in frames for row in f.itertuples(index=False)):
            rng, rest, counts = np.random.default_rng([plan.seed, group, 1]), np.array(drawn, dtype="i8"), []
            while rest.sum():
                counts.append(draw_counts(rest, int(min(plan.shard_blocks, rest.sum())), rng))
                rest = rest - counts[-1]
            parts = []
            for i, per_shard in enumerate(np.array(counts).T):
                number = first[i] + np.arange(per_shard.sum())
                turn = number // blocks[i]
                block = np.zeros_like(number)
                for t in np.unique(turn):
                    block[turn == t] = permuted(number[turn == t] % blocks[i], blocks[i], plan.seed + 1_000_003 * ranks[i] + int(t))
                shard = group * SHARDS_A_TASK + np.repeat(np.arange(len(per_shard)), per_shard)
                parts.append(pd.DataFrame({"shard": shard, "rank": ranks[i], "pass": turn, "block": block}))
            dealt = pd.concat(parts).sample(frac=1, random_state=plan.seed).sort_values("shard", kind="stable")
            dealt["place"] = dealt.groupby("shard").cumcount()
            yield dealt[["shard", "place", "rank", "pass", "block"]]

    spark = sources.sparkSession
    dealt = spark.createDataFrame(groups, "group long, drawn array<long>, first array<long>")
    return dealt.repartition(max(1, len(groups))).mapInPandas(deal, "shard long, place long, rank long, pass long, block long")


def mix(docs: DataFrame, plan: MixPlan = MixPlan()) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the pieces of them that the mixture takes.

    The first table has ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``at``, a
    number of its own for each document that has words, and ``ROW``, taken from ``docs`` if
    they have it. The second has ``at``, ``doc_id``,
    ``shard``, ``place``, ``pass`` and the piece's words from ``start`` to ``stop`` (exclusive).
    The same documents and plan give the same mixture. A null text has no words and is never
    taken; a null source is one source, the last.
    """
    row = F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()
    sized = texts(docs, F.col("source").cast("string").alias("source"), row.alias(ROW))
    size = F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    sized = materialize(sized.select("doc_id", "source", ROW, size, F.xxhash64("text").alias("digest")), "sizes")
    # The digest orders texts that share an id; the row number deals out the copies, which are all alike.
    order = [*_source_order(), F.xxhash64("doc_id"), *map(F.col, ("doc_id", "size", "digest", ROW))]
    lined = running_total(sized, "size", order, "at").drop("digest")
    sources = lined.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("at").alias("source_at"))
    sources = source_targets(sources, plan)
    # A source gives whole blocks, so a small one needs short blocks to come near its target.
    sources = sources.withColumn("length", F.least(F.lit(plan.block_words), F.greatest(F.lit(1), F.floor(F.col("source_size") / plan.least_blocks))).cast("long"))
    sources = materialize(sources.withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")).cast("long")), "source-targets")

    joined = lined.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source")))
    joined = joined.withColumn("offset", F.col("at") - F.col("source_at"))
    last = F.col("offset") + F.col("size")
    begins = F.col("block") * F.col("length")
    covered = (
        joined.filter("size > 0")
        .select("at", "doc_id", "rank", "length", "offset", last.alias("last"), F.explode(F.sequence(F.floor(F.col("offset") / F.col("length")), F.floor((last - 1) / F.col("length")))).alias("block"))
        .select("at", "doc_id", "rank", "block", (F.greatest("offset", begins) - F.col("offset")).alias("start"), (F.least("last", begins + F.col("length")) - F.col("offset")).alias("stop"))
    )
    # Both sides grow with the input; Spark can't estimate what the tasks deal and would broadcast it.
    pieces = covered.join(shard_blocks(sources, plan).hint("merge"), ["rank", "block"]).drop("rank", "block")
    found = joined.select(ROW, "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("at")).alias("at"))
    return found, pieces


def words_taken(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """Per document: ``size``, ``source_size``, ``target`` of its source, and ``taken``, the words that the mixture takes."""
    found, pieces = mix(docs, plan)
    taken = pieces.groupBy("at").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"))
    return found.join(taken, "at", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mixture as documents, with the columns of ``docs``: a row for every pass that takes some of a document.

    A document taken whole keeps its text as it is; otherwise the pieces follow each other on
    lines of their own. ``n_chars``, if there, is counted anew. Each row is a document, also
    where ``doc_id`` is null or repeated.
    """

    def cut(text: pd.Series, size: pd.Series, pieces: pd.Series) -> pd.Series:
        out = []
        for whole, words, spans in zip(text, size, pieces):
            runs = []
            for start, stop in sorted((s["start"], s["stop"]) for s in spans):
                if runs and runs[-1][1] == start:
                    runs[-1][1] = stop
                else:
                    runs.append([start, stop])
            if runs != [[0, words]]:
                at = [m.span() for m in re.finditer(WORD, whole)]
                whole = "\n".join(whole[at[a][0] : at[b - 1][1]] for a, b in runs)
            out.append(whole)
        return pd.Series(out, dtype="object")

    rows = numbered(docs)
    found, pieces = mix(rows, plan)
    spans = pieces.groupBy("at", "pass").agg(F.collect_list(F.struct("start", "stop")).alias("_pieces"))
    spans = found.join(spans, "at").select(ROW, F.col("size").alias("_size"), "_pieces")
    cut_text = F.pandas_udf(cut, "string")
    mixed = rows.join(spans, ROW).withColumn("text", cut_text("text", "_size", "_pieces"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)
