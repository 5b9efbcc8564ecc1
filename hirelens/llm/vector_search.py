"""Nearest neighbours by inner product with vantage-point trees.

Each run of rows in a partition is a shard with a tree of its own.  A node splits
its vectors by their distance to one of them; the triangle inequality tells which
side can't hold anything near enough.  ``slack`` divides the distance that a side
must be within to be searched: 1 is an exact search, more skips more.

One more coordinate gives all vectors of a shard the same length, which turns
the largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.ranking import top_k_per_group

#: Rows of a shard, vectors of a leaf, and queries searched for in one pass.
SHARD, LEAF, QUERIES = 8192, 256, 4096


class _Search:
    """The nearest vectors found so far for a block of queries."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, k: int, slack: float):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.points = np.column_stack((vectors, np.sqrt(np.maximum(norms.max() - norms, 0))))
        self.queries = np.column_stack((queries, np.zeros(len(queries))))
        self.norms, self.radius2 = np.einsum("ij,ij->i", queries, queries), norms.max()
        self.slack = slack
        self.near = np.full((len(queries), k), np.inf)
        self.at = np.full((len(queries), k), -1)
        self.visit(np.arange(len(vectors)), np.arange(len(queries)), self.build(np.arange(len(vectors))))

    def distances(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        squares = self.norms[queries][:, None] + self.radius2 - 2 * self.queries[queries] @ self.points[points].T
        return np.sqrt(np.maximum(squares, 0))

    def build(self, members: np.ndarray) -> tuple | None:
        """(vantage point, radius, inner members, outer members, inner tree, outer tree), or None for a leaf."""
        if len(members) <= LEAF:
            return None
        away = np.linalg.norm(self.points[members] - self.points[members[0]], axis=1)
        vantage = members[np.argmax(away)]  # a point at the edge splits better than one in the middle
        away = np.linalg.norm(self.points[members] - self.points[vantage], axis=1)
        order = np.argsort(away, kind="stable")
        half = len(members) // 2
        inner, outer = members[order[:half]], members[order[half:]]
        return vantage, away[order[half]], inner, outer, self.build(inner), self.build(outer)

    def visit(self, members: np.ndarray, queries: np.ndarray, tree: tuple | None) -> None:
        if not len(queries):
            return
        if tree is None:
            near = np.concatenate((self.near[queries], self.distances(queries, members)), axis=1)
            at = np.concatenate((self.at[queries], np.broadcast_to(members, (len(queries), len(members)))), axis=1)
            k = self.near.shape[1]
            best = np.argpartition(near, k - 1, axis=1)[:, :k]
            self.near[queries], self.at[queries] = np.take_along_axis(near, best, 1), np.take_along_axis(at, best, 1)
            return
        vantage, radius, inner, outer, inner_tree, outer_tree = tree
        edge = self.distances(queries, np.array([vantage]))[:, 0] - radius
        within = edge < 0
        self.visit(inner, queries[within], inner_tree)
        self.visit(outer, queries[~within], outer_tree)
        close = np.abs(edge) * self.slack <= self.near[queries].max(axis=1)
        self.visit(outer, queries[within & close], outer_tree)
        self.visit(inner, queries[~within & close], inner_tree)


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, slack: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, inner product) of each query's ``k`` nearest in a shard, its own row left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Equal vectors share one point of the tree; their smallest ids stand for them.
    _, first, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    by_group = np.argsort(group.ravel(), kind="stable")
    sizes = np.bincount(group.ravel())
    starts = np.cumsum(sizes) - sizes
    found = _Search(vectors[first], queries, min(k + 1, len(first)), slack).at
    row, place = np.nonzero(found >= 0)
    point = found[row, place]
    scores = (queries[row] * vectors[first[point]]).sum(axis=1)  # summed in one order, so equal vectors tie
    copies = np.minimum(sizes[point], k + 1)
    pick = np.repeat(starts[point] - (np.cumsum(copies) - copies), copies) + np.arange(copies.sum())
    row, scores, near = np.repeat(row, copies), np.repeat(scores, copies), ids[by_group[pick]]
    other = near != query_ids[row]
    row, scores, near = row[other], scores[other], near[other]
    order = np.lexsort((near, -scores, row))
    row, scores, near = row[order], scores[order], near[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[keep]], near[keep], scores[keep]


def _matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    lists = rows.column("vector")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    ids = rows.column("vec_id").to_numpy()
    return ids, lists.flatten().to_numpy().reshape(len(ids), -1) if len(ids) else np.empty((0, 0))


def _nearest_in(block: Broadcast, k: int, slack: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = block.value

        def searched(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            found = search_shard(*_matrix(pa.Table.from_batches(held)), query_ids, queries, k, slack)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD):
                held.append(batch.slice(at, SHARD))
                size += held[-1].num_rows
                if size >= SHARD:
                    yield searched(held)
                    held, size = [], 0
        if size:
            yield searched(held)

    return run


def nearest(vectors: DataFrame, queries: Column, k: int = 20, slack: float = 1.0) -> DataFrame:
    """Each query's ``k`` nearest other rows: ``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product).

    ``vectors`` has an integer ``vec_id`` and an array ``embedding``; ``queries`` is a condition that
    marks the rows to search for.  Nearest come first, ties by smaller ``vec_id``.  Rows without an id
    and vectors that are null, empty, zero, or hold a null or non-finite value take no part.  Vectors
    of different lengths are never compared.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asked"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    )
    found = None
    for width, asked in rows.where("asked").groupBy(F.size("vector")).count().orderBy(F.size("vector")).collect():
        alike = rows.where(F.size("vector") == width)
        blocks = -(-asked // QUERIES)
        for block in range(blocks):
            part = alike.where(F.col("asked") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).select("vec_id", "vector")
            sent = vectors.sparkSession.sparkContext.broadcast(_matrix(part.toArrow()))
            near = alike.select("vec_id", "vector").mapInArrow(_nearest_in(sent, k, slack), "query_id long, vec_id long, score double")
            found = near if found is None else found.unionByName(near)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
    ranked = top_k_per_group(found, ["query_id"], [F.col("score").desc(), F.col("vec_id")], k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def run_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20, slack=4.0)
