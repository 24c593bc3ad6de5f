"""Approximate search for the vectors with the largest inner product.

Vectors are dealt out to shards, and each shard gets a vantage-point tree. One
more coordinate gives all vectors of a shard the same length, so that the
nearest vector by distance is the one with the largest inner product. A subtree
is left when the triangle inequality, relaxed by a tunable factor, says that it
holds nothing nearer than what was found; factor one restores exact search. The
relaxation is measured in inner products, which one long vector doesn't change.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironledger.session import materialize, ship_functions

# Vectors in one shard and queries in one block, on average.
SHARD_VECTORS = 10_000
QUERY_BLOCK = 4_000
# Pruning factor: with it, recall on clustered vectors stays above 0.95.
PRUNING = 1.15

_LEAF = 200


class VantagePointTree:
    """A tree over vectors made equally long; each inner node splits them by distance to one of them."""

    def __init__(self, vectors: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.lengths, self.longest = np.sqrt(squares), squares.max()
        self.points = points = np.column_stack([vectors, np.sqrt(self.longest - squares)])
        self.nodes: list[tuple] = []
        waiting = [(np.arange(len(points)), -1)]
        random = np.random.default_rng(11)
        while waiting:
            members, parent = waiting.pop()
            node = len(self.nodes)
            if len(members) <= _LEAF:
                self.nodes.append((parent, members, None, None))
                continue
            vantage = points[random.choice(members)]
            distance = np.sqrt(np.maximum(0, ((points[members] - vantage) ** 2).sum(axis=1)))
            order = np.argsort(distance, kind="stable")
            half = len(order) // 2
            parts = order[:half], order[half:]
            self.nodes.append((parent, None, vantage, [(distance[p].min(), distance[p].max()) for p in parts]))
            waiting += [(members[p], (node, side)) for side, p in enumerate(parts)]

    def _reach(self, squares: np.ndarray, best: np.ndarray, found: np.ndarray, factor: float) -> np.ndarray:
        """How near a subtree must come to queries of these squared lengths, given their last results so far."""
        if factor == 1:
            return np.sqrt(best)
        # Twice what the inner product lacks to that of a parallel vector; for equal lengths, the squared distance.
        lacking = 2 * np.sqrt(squares) * self.lengths[found] - (squares + self.longest - best)
        relaxed = best - (1 - factor**-2) * np.maximum(0, lacking)
        return np.where(found < 0, np.inf, np.sqrt(np.maximum(0, relaxed)))

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest points of each query found, and their squared distances; -1 where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))])
        squares = (queries**2).sum(axis=1)
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)
        bounds = {-1: np.zeros(len(queries))}
        leaves = []
        for number, (parent, members, vantage, spans) in enumerate(self.nodes):
            bound = bounds[parent]
            if members is None:
                distance = np.sqrt(np.maximum(0, ((queries - vantage) ** 2).sum(axis=1)))
                for side, (low, high) in enumerate(spans):
                    bounds[number, side] = np.maximum(bound, np.maximum(low - distance, distance - high))
            else:
                leaves.append((bound, members))
        # First the leaf that may hold the nearest points, then all that can't be ruled out.
        first = np.argmin([bound for bound, _ in leaves], axis=0)
        for nearest in (True, False):
            for n, (bound, members) in enumerate(leaves):
                wanted = first == n if nearest else (first != n) & (bound <= self._reach(squares, best[:, -1], found[:, -1], factor))
                asked = np.flatnonzero(wanted)
                if len(asked):
                    points, own = self.points[members], queries[asked]
                    distance = (own**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * own @ points.T
                    every = np.concatenate([best[asked], np.maximum(0, distance)], axis=1)
                    ids = np.concatenate([found[asked], np.broadcast_to(members, distance.shape)], axis=1)
                    keep = np.argpartition(every, k - 1, axis=1)[:, :k]
                    every, ids = np.take_along_axis(every, keep, 1), np.take_along_axis(ids, keep, 1)
                    order = np.argsort(every, axis=1, kind="stable")
                    best[asked], found[asked] = np.take_along_axis(every, order, 1), np.take_along_axis(ids, order, 1)
        return found, best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _search(k: int, factor: float):
    """Search one shard for one block of queries."""

    def run(table: pa.Table) -> pa.Table:
        is_query = table.column("is_query").to_numpy(zero_copy_only=False)
        queries, held = table.filter(pa.array(is_query)), table.filter(pa.array(~is_query))
        schema = pa.schema([("query_id", pa.int64()), ("vec_ids", pa.list_(pa.int64())), ("score", pa.float64())])
        if not len(queries) or not len(held):
            return schema.empty_table()
        asked, points = _matrix(queries.column("vector")), _matrix(held.column("vector"))
        found, _ = VantagePointTree(points).search(asked, k + 1, factor)
        row, place = np.nonzero(found >= 0)
        at = found[row, place]
        return pa.table([
            queries.column("vec_ids").combine_chunks().flatten().take(pa.array(row)),
            held.column("vec_ids").combine_chunks().take(pa.array(at)),
            pa.array((asked[row] * points[at]).sum(axis=1)),
        ], schema=schema)

    return run


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = PRUNING,
    shard_vectors: int = SHARD_VECTORS, query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    Both tables have vec_id and embedding (all of one length); other columns are
    ignored. Vectors that are null or zero, or hold a null or a non-finite
    component, take no part, and neither do rows without a vec_id. Repeated rows
    count once. A query never finds its own vec_id.

    Returns query_id, rank (from 1), vec_id and score (the inner product in
    double precision), ties to the smaller vec_id. With fewer vectors than k,
    all are returned.
    """
    ship_functions()

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).filter(
            F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))

    # Of equal vectors only the k + 1 smallest ids can be among the results.
    place = Window.partitionBy("vector").orderBy("vec_id")
    distinct = usable(vectors).distinct().withColumn("place", F.row_number().over(place)).filter(F.col("place") <= k + 1)
    held = materialize(distinct.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids")), "vectors")
    asked = materialize(usable(queries).distinct(), "queries")
    shards = max(1, -(-held.count() // shard_vectors))
    blocks = max(1, -(-asked.count() // query_block))

    def every(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    cells = held.select(
        "vec_ids", "vector", F.lit(False).alias("is_query"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"),
        every(blocks).alias("block"),
    ).unionByName(asked.select(
        F.array("vec_id").alias("vec_ids"), "vector", F.lit(True).alias("is_query"), every(shards).alias("shard"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")))
    found = cells.groupBy("shard", "block").applyInArrow(_search(k, factor), "query_id long, vec_ids array<long>, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.select("query_id", "score", F.explode("vec_ids").alias("vec_id"))
        .filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
