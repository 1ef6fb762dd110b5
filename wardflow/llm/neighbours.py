"""Approximate nearest neighbours by a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.texts import ship_package
from wardflow.llm.vectors import best_of_each, is_finite, matrix

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@dataclass
class Tree:
    """Inner nodes split by a direction's median; a child below zero is leaf number ``-child - 1``."""

    directions: np.ndarray
    splits: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into."""
        node = np.zeros(len(vectors), np.int64)
        while len(inner := np.flatnonzero(node >= 0)):
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.directions[at]) > self.splits[at]
            node[inner] = self.children[at, side.astype(np.int64)]
        return -node - 1


def grow_tree(sample: np.ndarray, leaf_size: int, random: np.random.Generator) -> Tree:
    """Split a sample by random projections until at most ``leaf_size`` vectors share a leaf."""
    directions, splits, children = [np.zeros(sample.shape[1])], [0.0], [[-1, -1]]
    leaves, open_nodes = 1, [(0, np.arange(len(sample)))]
    while open_nodes:
        node, inside = open_nodes.pop()
        for _ in range(5):
            one, two = sample[random.choice(inside, 2)] if len(inside) else np.zeros((2, sample.shape[1]))
            direction = (one - two) / max(np.linalg.norm(one - two), 1e-12)
            along = sample[inside] @ direction
            split = float(np.median(along)) if len(inside) else 0.0
            if 0 < (right := int((along > split).sum())) < len(inside):
                break
        directions[node], splits[node] = direction, split
        for side, part in enumerate((inside[along <= split], inside[along > split])):
            if len(part) > leaf_size and right:
                children[node][side] = len(splits)
                open_nodes.append((len(splits), part))
                directions.append(direction)
                splits.append(0.0)
                children.append([-1, -1])
            else:
                children[node][side] = -leaves
                leaves += 1
    return Tree(np.array(directions), np.array(splits), np.array(children))


def nearest_leaves(forest: list[Tree], query: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` most promising (tree, leaf) pairs of the whole forest.

    One priority queue holds the open nodes of all trees, ordered by the largest distance to a split that the
    query had to cross on the way there.
    """
    queue = [(0.0, tree, 0) for tree in range(len(forest))]
    margins = [tree.directions @ query - tree.splits for tree in forest]
    found: list[tuple[int, int]] = []
    while queue and len(found) < count:
        crossed, tree, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[tree][node]
            near, far = forest[tree].children[node][:: 1 if margin <= 0 else -1]
            heapq.heappush(queue, (max(crossed, abs(margin)), tree, int(far)))
            node = int(near)
        found.append((tree, -node - 1))
    return found


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    trees: int = 12,
    leaf_share: float = 1 / 400,
    visited: int = 340,
    sample: int = 20_000,
) -> DataFrame:
    """About the ``k`` nearest vectors of each query by Euclidean distance: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding, with finite components. A forest is grown for each length of vectors that
    occurs, from at most ``sample`` vectors in all, with leaves that hold about ``leaf_share`` of them; then every vector
    is put into its leaf of each tree. A query visits the ``visited`` best leaves of its forest, and distances to all
    vectors there are computed exactly. Of equal vectors only the k + 1 with the smallest vec_id can appear in any
    result, so the others are left out before; this keeps leaves small. A query's own vec_id is no neighbour and ties go to
    the smaller vec_id. Repeated rows count once, and rows without a vec_id take no part. An empty table has no neighbours.
    """
    ship_package(vectors.sparkSession)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = (
        vectors.where(F.col("vec_id").isNotNull())
        .select("vec_id", "embedding")
        .distinct()
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
    )
    picked = vectors.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()
    by_length: dict[int, list] = {}
    for x in picked:
        by_length.setdefault(len(x.embedding), []).append(x.embedding)
    random = np.random.default_rng(11)
    forests = {}
    for length, some in by_length.items():
        rows = np.array(some, float)
        leaf_size = max(2 * k, int(len(rows) * leaf_share))
        forests[length] = [grow_tree(rows, leaf_size, random) for _ in range(trees)]
    shared = vectors.sparkSession.sparkContext.broadcast(forests)

    def forest(length: int) -> list[Tree]:
        """The trees for a length; one that is too rare for the sample has a single leaf."""
        return shared.value.get(length) or [Tree(np.zeros((1, length)), np.zeros(1), np.array([[-1, -1]]))]

    def alike(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[pa.Array, list[Tree], pa.RecordBatch]]:
        """Rows of one length at a time, with that length and its forest."""
        for whole in batches:
            lengths = pc.list_value_length(whole.column("embedding"))
            for length in lengths.unique().to_pylist():
                same = whole.filter(pc.equal(lengths, length))
                for begin in range(0, same.num_rows, limit):
                    batch = same.slice(begin, limit)
                    yield pa.array([length] * batch.num_rows, pa.int32()), forest(length), batch

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, grown, batch in alike(batches, 10_000):
            found = matrix(batch.column("embedding"))
            for number, tree in enumerate(grown):
                leaf = pa.array((number << 32) + tree.leaves(found))
                yield pa.RecordBatch.from_arrays([length, leaf, *batch.columns], names)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, grown, batch in alike(batches, 100):
            leaves = [nearest_leaves(grown, x, visited) for x in matrix(batch.column("embedding"))]
            row = pa.array(np.repeat(np.arange(len(leaves)), [len(x) for x in leaves]))
            leaf = pa.array([(tree << 32) + number for x in leaves for tree, number in x], pa.int64())
            yield pa.RecordBatch.from_arrays([length.take(row), leaf, *(x.take(row) for x in batch.columns)], names)

    def rerank(members: pa.Table, visitors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if members.num_rows and visitors.num_rows:
            ids, inside = members["vec_id"].to_numpy(), matrix(members["embedding"])
            for query_id, query in zip(visitors["vec_id"].to_numpy(), matrix(visitors["embedding"]), strict=True):
                distances = np.sqrt(((inside - query) ** 2).sum(axis=1))
                best = np.lexsort((ids, distances))[: k + 1]
                best = best[ids[best] != query_id][:k]
                found.append((np.full(len(best), query_id), ids[best], distances[best]))
        if not found:
            return FOUND.empty_table()
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], schema=FOUND)

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )

    names = ["length", "leaf", "vec_id", "embedding"]
    placed = "length int, leaf long, vec_id long, embedding array<double>"
    found = (
        usable(vectors)
        .mapInArrow(place, placed)
        .groupBy("length", "leaf")
        .cogroup(usable(queries).mapInArrow(visit, placed).groupBy("length", "leaf"))
        .applyInArrow(rerank, "query_id long, vec_id long, score double")
    )
    return best_of_each(found.distinct(), k, nearest_first=True)


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(is_finite()).where(length > 0)
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)
