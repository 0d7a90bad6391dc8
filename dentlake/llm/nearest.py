"""Nearest neighbours by inner product, with vantage-point trees.

The vectors are dealt out to shards of a bounded size; each shard is one tree.
A node of a tree parts its vectors by their distance from a vantage point.  By
the triangle inequality a part can be left out if every vector in it must be
farther away than the worst neighbour found so far.  A factor below one leaves
out parts that are only likely to be too far away; factor one is exact.

Inner products become distances by one more component: a vector x gets
sqrt(M^2 - |x|^2), where M is the greatest length in the shard, and a query gets 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
LEAF_ROWS = 128
#: Queries that go through a tree together.
QUERY_ROWS = 1024


class VantageTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 5):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = squares.max()
        self.ids, self.vectors = ids, vectors
        self.points = np.column_stack([vectors, np.sqrt(self.reach - squares)])
        self.rng = np.random.default_rng(seed)
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        """A leaf's rows, or the vantage point and two parts, each with its least and greatest distance."""
        if len(rows) <= LEAF_ROWS:
            return rows
        point = self.points[self.rng.choice(rows)]
        away = np.linalg.norm(self.points[rows] - point, axis=1)
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        parts = [(away[o[0]], away[o[-1]], self._node(rows[o])) for o in (order[:half], order[half:])]
        return point, parts

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, id, inner product) of up to k neighbours each; ``own`` holds the queries' ids, which are no neighbours of theirs."""
        found = Found(self, own, queries, k)
        everyone = np.arange(len(own))
        self._descend(self.root, everyone, found)
        self._visit(self.root, everyone, found, factor)
        query, place = np.nonzero(found.rows >= 0)
        rows = found.rows[query, place]
        return query, self.ids[rows], np.einsum("ij,ij->i", queries[query], self.vectors[rows])

    def _descend(self, node, who: np.ndarray, found: Found) -> None:
        """To each query's nearest leaf, for a first bound."""
        if isinstance(node, np.ndarray):
            found.home[who] = id(node)
            found.compare(node, who)
        elif len(who):
            point, ((_, near, inner), (far, _, outer)) = node
            inside = found.away(point, who) * 2 < near + far
            self._descend(inner, who[inside], found)
            self._descend(outer, who[~inside], found)

    def _visit(self, node, who: np.ndarray, found: Found, factor: float) -> None:
        if isinstance(node, np.ndarray):
            found.compare(node, who[found.home[who] != id(node)])
            return
        point, parts = node
        away = found.away(point, who)
        for least, most, part in parts:
            gap = np.maximum(away - most, least - away)
            near = gap <= factor * found.worst(who) + 1e-9
            if near.any():
                self._visit(part, who[near], found, factor)


class Found:
    """The best k rows of each query so far, by distance and then id."""

    def __init__(self, tree: VantageTree, own: np.ndarray, queries: np.ndarray, k: int):
        self.tree, self.own, self.queries, self.k = tree, own, queries, k
        self.squares = np.einsum("ij,ij->i", queries, queries)
        self.far = np.full((len(own), k), np.inf)
        self.rows = np.full((len(own), k), -1)
        self.home = np.zeros(len(own), "i8")  # the leaf that gave the first bound

    def away(self, point: np.ndarray, who: np.ndarray) -> np.ndarray:
        square = self.squares[who] + self.tree.reach - 2 * (self.queries[who] @ point[:-1])
        return np.sqrt(np.maximum(square, 0))

    def worst(self, who: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.far[who, -1], 0))

    def compare(self, rows: np.ndarray, who: np.ndarray) -> None:
        if not len(who) or not len(rows):
            return
        ids = self.tree.ids
        square = (self.squares[who] + self.tree.reach)[:, None] - 2 * (self.queries[who] @ self.tree.vectors[rows].T)
        square = np.round(square, 12)  # equal vectors shall be equally far
        square[ids[rows] == self.own[who][:, None]] = np.inf
        better = np.nonzero((square <= self.far[who, -1:]).any(1))[0]
        who = who[better]
        rows = np.broadcast_to(rows, (len(who), len(rows)))
        square, rows = np.hstack([self.far[who], square[better]]), np.hstack([self.rows[who], rows])
        rows = np.where(np.isinf(square), -1, rows)
        best = np.lexsort((ids[rows], square), axis=1)[:, : self.k]
        self.far[who] = np.take_along_axis(square, best, 1)
        self.rows[who] = np.take_along_axis(rows, best, 1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)


def _search_shards(k: int, factor: float):
    """Each shard's vectors come first and make its tree; its queries follow and are answered as they come."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)], 1)
            cuts = [0, *(np.nonzero((keys[1:] != keys[:-1]).any(1))[0] + 1), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if keys[start, 0] != shard:
                    shard, parts, tree = keys[start, 0], [], None
                ids, vectors = part.column("id").to_numpy(), _vectors(part)
                if not keys[start, 1]:
                    parts.append((ids, vectors))
                    continue
                if not parts:  # a shard without candidates
                    continue
                tree = tree or VantageTree(*(np.concatenate(p) for p in zip(*parts)))
                for i in range(0, len(ids), QUERY_ROWS):
                    own = ids[i : i + QUERY_ROWS]
                    query, near, score = tree.search(own, vectors[i : i + QUERY_ROWS], k, factor)
                    yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(near), pa.array(score)], ["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, id: str, vector: str, is_query, k: int = 20, factor: float = 0.8, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the greatest inner product
    for each row that ``is_query`` (a condition) holds for, the row itself left out.

    Ids are whole numbers and not null; equal products rank by id.  Vectors that
    are null or zero or hold a null or non-finite component take no part, and only
    vectors with the same number of components are compared.  With ``factor`` 1 the search is exact.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(sound).select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    shards = max(1, -(-rows.count() // shard_rows))
    # Numbers of shards; those of different vector lengths are apart.
    first = F.size("vector").cast("long") * shards
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    candidates = kept.select((first + F.pmod(F.xxhash64("id"), F.lit(shards))).alias("shard"), F.lit(False).alias("is_query"), "id", "vector")
    queries = rows.where("is_query").select(F.explode(F.sequence(first, first + shards - 1)).alias("shard"), "is_query", "id", "vector")
    found = (
        candidates.unionByName(queries)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(_search_shards(k, factor), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
