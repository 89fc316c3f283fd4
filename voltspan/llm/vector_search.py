"""Nearest neighbours by cosine, with multiprobe p-stable hashing.

Each table cuts random projections of the unit vectors into cells of fixed width; the
cells together name a bucket. A query visits its own bucket and, in the order in which
they are likely to hold near vectors, buckets a cell away in some projections. Vectors in
a visited bucket are ranked by their exact cosine right there, and only the best of each
go on, so no list of candidates is ever moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan.session import materialize

SHARD_ROWS = 20_000
CROWDED_ROWS = 50_000  # of one bucket; larger ones are split
CROWDED_SHARE = 1e-4  # a bucket may hold this share before it is split, so at most 10,000 are


@dataclass(frozen=True)
class HashPlan:
    """More tables and probes find more of the true neighbours and read more of the vectors."""

    tables: int = 8
    hashes: int = 4
    width: float = 1.0
    probes: int = 64
    seed: int = 42

    def projections(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return rng.normal(size=(self.tables * self.hashes, size)), rng.uniform(0, self.width, self.tables * self.hashes)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(-1, size)


def _cells(vectors: np.ndarray, plan: HashPlan) -> np.ndarray:
    """Places in units of the cell width: vectors x tables x hashes."""
    directions, offsets = plan.projections(vectors.shape[1])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return ((unit @ directions.T + offsets) / plan.width).reshape(len(vectors), plan.tables, plan.hashes)


def _names(cells: np.ndarray) -> np.ndarray:
    """One number for the cells along the last axis."""
    name = np.zeros(cells.shape[:-1], dtype="i8")
    for i in range(cells.shape[-1]):
        name = name * 1_000_003 + cells[..., i].astype("i8")
    return name


def probe_order(places: np.ndarray, probes: int) -> np.ndarray:
    """The buckets to visit for places (queries x hashes), most promising first.

    A step to a neighbouring cell costs the squared distance to its border; the cheapest
    sets of steps come first.
    """
    steps = np.array(list(product((-1, 0, 1), repeat=places.shape[1])))
    inside = places - np.floor(places)
    cost = np.stack([inside**2, np.zeros_like(inside), (1 - inside) ** 2])  # to step down, to stay, to step up
    total = sum(cost[steps[:, i] + 1, :, i] for i in range(places.shape[1])).T
    best = np.argsort(total, axis=1, kind="stable")[:, :probes]
    return _names(np.floor(places)[:, None, :] + steps[best])


def _hashed(vectors: DataFrame, plan: HashPlan, size: int, probes: int) -> DataFrame:
    """A row per table and bucket: a vector's own buckets, or with ``probes`` those that it visits as a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                places = _cells(_matrix(batch.column("vector"), size), plan)
                for table in range(plan.tables):
                    names = probe_order(places[:, table], probes) if probes else _names(np.floor(places[:, table]))[:, None]
                    row = np.repeat(np.arange(len(names)), names.shape[1])
                    taken = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.full(len(row), table, "i4")), pa.array(names.ravel())], ["id", "vector", "table", "bucket"])

    return vectors.mapInArrow(run, "id long, vector array<double>, table int, bucket long")


def _best(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each query, each vector once; ties go to the smaller id."""
    order = np.lexsort((found, -score, query))
    q, f = query[order], found[order]
    once = np.append(True, (q[1:] != q[:-1]) | (f[1:] != f[:-1])) if len(q) else np.zeros(0, bool)
    order, q = order[once], q[once]
    starts = np.flatnonzero(np.append(True, q[1:] != q[:-1])) if len(q) else np.zeros(0, "i8")
    rank = np.arange(len(q)) - np.repeat(starts, np.diff(np.append(starts, len(q))))
    return order[rank < k]


def _rank_shards(vectors: DataFrame, queries: DataFrame, size: int, k: int) -> DataFrame:
    """``query``, ``found`` and ``score``: the best vectors for each query among those that share ``place`` with it."""

    def run(there: pa.Table, asking: pa.Table) -> pa.Table:
        parts = []
        if len(there) and len(asking):
            ids, data = there.column("id").to_numpy(), _matrix(there.column("vector"), size)
            wanted, asked = asking.column("id").to_numpy(), _matrix(asking.column("vector"), size)
            lengths, own = np.sqrt((data**2).sum(axis=1)), np.sqrt((asked**2).sum(axis=1))
            places, sought = there.column("place").to_numpy(), asking.column("place").to_numpy()
            by_place, by_sought = np.argsort(places, kind="stable"), np.argsort(sought, kind="stable")
            for place in np.intersect1d(places, sought):
                rows = by_place[np.searchsorted(places, place, "left", by_place) : np.searchsorted(places, place, "right", by_place)]
                asks = by_sought[np.searchsorted(sought, place, "left", by_sought) : np.searchsorted(sought, place, "right", by_sought)]
                for some in np.array_split(asks, -(-len(asks) // 256)):
                    rough = (asked[some] @ data[rows].T) / own[some, None] / lengths[rows]
                    rough[wanted[some, None] == ids[rows]] = -np.inf
                    least = np.partition(rough, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(some), -2.0)
                    q, r = np.nonzero((rough >= least[:, None] - 1e-12) & (rough > -np.inf))
                    # Summed alike for all, so that copies of a vector tie.
                    exact = (asked[some[q]] * data[rows[r]]).sum(axis=1) / (own[some[q]] * lengths[rows[r]])
                    parts.append((wanted[some[q]], ids[rows[r]], exact))
        query, found, score = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0))
        best = _best(query, found, score, k)
        return pa.table({"query": query[best], "found": found[best], "score": score[best]})

    return vectors.groupBy("shard").cogroup(queries.groupBy("shard")).applyInArrow(run, "query long, found long, score double")


def _sharded(rows: DataFrame, shards: int) -> DataFrame:
    """Rows under a number for their table, bucket and part, dealt to shards by it."""
    place = F.xxhash64("table", "bucket", "part")
    return rows.select("id", "vector", place.alias("place"), F.pmod(place, F.lit(shards)).cast("int").alias("shard"))


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``id`` and ``vector`` of the rows that can take part, and the vectors' size.

    Left out are null, empty and zero vectors, those with a component that is null or not
    finite, those of another size than most, and rows without id. Rows that share an id count
    once, with the smallest vector.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    rows = rows.filter("id is not null and size(vector) > 0").filter(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    size = rows.agg(F.mode(F.size("vector"))).first()[0] or 0
    return materialize(rows.filter(F.size("vector") == size).groupBy("id").agg(F.min("vector").alias("vector")), "vectors"), size


def nearest_neighbours(vectors: DataFrame, query_every: int = 50, k: int = 5, plan: HashPlan = HashPlan()) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest vectors found for each query.

    Queries are the usable vectors whose id is divisible by ``query_every``; any other vector may
    be found. Of equal vectors only the first ``k`` + 1 ids are indexed, as no query can need
    more. A query that finds fewer than ``k`` in its buckets is compared with all vectors, in blocks.
    """
    rows, size = usable_vectors(vectors)
    schema = "query_id long, rank int, vec_id long, score double"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    copies = Window.partitionBy("vector").orderBy("id")
    kept = materialize(rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"), "indexed-vectors")
    queries = rows.filter(F.col("id") % query_every == 0)
    total = kept.count()

    buckets = _hashed(kept, plan, size, 0)
    limit = max(CROWDED_ROWS, CROWDED_SHARE * total * plan.tables)
    crowded = buckets.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > limit)
    # Each one holds over CROWDED_SHARE of all rows, so there are at most 1 / CROWDED_SHARE of them.
    crowded = F.broadcast(crowded.select("table", "bucket", F.ceil(F.col("n") / limit).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    shards = max(1, -(-total * plan.tables // SHARD_ROWS))
    indexed = buckets.join(crowded, ["table", "bucket"], "left").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    visits = _hashed(queries, plan, size, plan.probes).join(crowded, ["table", "bucket"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    found = _rank_shards(_sharded(indexed, shards), _sharded(visits, shards), size, k)
    found = materialize(found.groupBy("query", "found").agg(F.max("score").alias("score")), "neighbours")

    enough = found.groupBy("query").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
    short = queries.join(enough, F.col("id") == F.col("query"), "left_anti")
    if not short.isEmpty():
        blocks = max(1, -(-total // SHARD_ROWS))
        block = lambda n: [F.lit(0).alias("table"), F.lit(0).alias("bucket"), n.alias("part")]
        everywhere = short.select("id", "vector", *block(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        rest = _rank_shards(_sharded(kept.select("id", "vector", *block(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))), blocks), _sharded(everywhere, blocks), size, k)
        found = found.unionByName(rest).groupBy("query", "found").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("found").alias("vec_id"), "score")
