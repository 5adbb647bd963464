"""Nearest vectors by inner product with vantage-point trees.

Vectors are dealt over shards by their id and every query meets every shard, in
blocks.  A shard's task builds a tree: each node holds a vantage point and the
radius that halves its vectors.  Largest inner product becomes smallest
distance by one more dimension that brings all vectors to equal length.  All
queries of a block go down the tree together, each to its nearer side first;
the other side is skipped if the triangle inequality rules it out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF_ROWS = 512
SHARD_ROWS = 16_384
QUERY_ROWS = 8_192


class VantageTree:
    """A tree over the rows of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.root = self._build(np.arange(len(ids)))

    def _distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        """Distance of queries, whose added component is 0, to a vantage point."""
        return np.sqrt(np.maximum((points * points).sum(axis=1) + self.longest - 2 * points @ self.vectors[vantage], 0))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        vantage = int(rows[0])
        own = self.vectors[rows]
        added = np.sqrt(np.maximum(self.longest - (own * own).sum(axis=1), 0))
        apart = np.sqrt(np.maximum(2 * (self.longest - own @ own[0] - added * added[0]), 0))
        radius = float(np.median(apart))
        inner = apart <= radius
        if inner.all():
            return rows
        return vantage, radius, self._build(rows[inner]), self._build(rows[~inner])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) of each query, -inf where there are fewer."""
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.query_ids, self.queries, self.factor = query_ids, queries, factor
        self.squares = (queries * queries).sum(axis=1)
        self._visit(self.root, np.arange(len(queries)))
        return self.scores, self.found

    def _visit(self, node, asked: np.ndarray) -> None:
        if not len(asked):
            return
        if isinstance(node, np.ndarray):
            self._compare(node, asked)
            return
        vantage, radius, inner, outer = node
        apart = self._distances(self.queries[asked], vantage)
        inside = apart <= radius
        self._visit(inner, asked[inside])
        self._visit(outer, asked[~inside])
        worst = np.sqrt(np.maximum(self.squares[asked] + self.longest - 2 * self.scores[asked, -1], 0))
        open_ = np.abs(apart - radius) <= self.factor * worst + 1e-9
        self._visit(outer, asked[inside & open_])
        self._visit(inner, asked[~inside & open_])

    def _compare(self, rows: np.ndarray, asked: np.ndarray) -> None:
        ids = self.ids[rows]
        scores = self.queries[asked] @ self.vectors[rows].T
        scores[self.query_ids[asked][:, None] == ids] = -np.inf
        k = self.scores.shape[1]
        scores = np.hstack([self.scores[asked], scores])
        ids = np.hstack([self.found[asked], np.broadcast_to(ids, (len(asked), len(ids)))])
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        row, col = np.nonzero(scores >= least)
        order = np.lexsort((ids[row, col], -scores[row, col], row))
        row, col = row[order], col[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, col, rank = row[rank < k], col[rank < k], rank[rank < k]
        self.scores[asked[row], rank], self.found[asked[row], rank] = scores[row, col], ids[row, col]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _fewer_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Positions without those that equal vectors of ``most`` smaller ids push
    out of every answer."""
    order = np.argsort(ids)
    same = np.unique(vectors[order], axis=0, return_inverse=True)[1].ravel()
    by = np.argsort(same, kind="stable")
    rank = np.arange(len(by)) - np.searchsorted(same[by], same[by])
    return order[by[rank < most]]


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, factor: float = 1.0) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` rows with the largest inner
    product for each query, the query's own id left out.

    ``factor`` scales the distance within which the far side of a node is still
    searched: 1 gives exact answers, less gives faster ones that may miss some.
    Equal scores rank by id.  Rows take no part if the id is NULL or the vector
    is NULL, zero, of another length than most, or holds a NULL or non-finite
    component.  Rows with equal ids count once, with the smaller vector.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        return rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"))

    vectors, queries = usable(vectors), usable(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, width = vectors.agg(F.count("*"), F.mode(F.size("vector"))).first()
    of_width = F.size("vector") == (width or 0)
    longest = vectors.filter(of_width).agg(F.max(square)).first()[0] or 0.0
    asked = queries.filter(of_width).count()
    shards, blocks = math.ceil(rows / SHARD_ROWS) or 1, math.ceil(asked / QUERY_ROWS) or 1

    def placed(side: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return (side.filter(of_width).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)))))

    def answer(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids, matrix = shard["id"].to_numpy(), _matrix(shard["vector"], width) if len(shard) else np.zeros((0, width or 1))
        asked_ids, points = block["id"].to_numpy(), _matrix(block["vector"], width) if len(block) else np.zeros((0, width or 1))
        kept = _fewer_copies(ids, matrix, k + 1)
        scores, found = VantageTree(ids[kept], matrix[kept], longest).search(asked_ids, points, k, factor)
        row, rank = np.nonzero(scores > -np.inf)
        return pa.table({"query_id": asked_ids[row], "id": found[row, rank], "score": scores[row, rank]})

    left = placed(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = placed(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(answer, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
