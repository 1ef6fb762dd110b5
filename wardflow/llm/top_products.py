"""Exact search for the largest inner products through a vector-approximation file."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.texts import ship_package
from wardflow.llm.vectors import best_of_each, is_finite, matrix

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class ApproximationFile:
    """Vectors of whole numbers, with a small cell number for each component.

    The cells alone bound every inner product, so most vectors are never read exactly.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: int = 64) -> None:
        self.ids, self.vectors = ids, vectors
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.edges = low + (high - low + 1) * np.arange(cells + 1)[:, None] / cells
        self.cells = ((vectors - low) * cells // (high - low + 1)).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """An upper bound of each query's inner product with each vector, from the cells alone."""
        at = np.arange(self.vectors.shape[1])
        low, high = self.edges[self.cells, at], self.edges[self.cells + np.uint8(1), at]
        top = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        return top + 1 + 1e-9 * np.abs(top)

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best ids and scores: exact vectors are read from the highest bound down until no other can enter."""
        others = np.flatnonzero(self.ids != query_id)
        first = others
        if len(others) > 8 * k:
            first = others[np.argpartition(-bounds[others], 8 * k)[: 8 * k]]
        scores = self.vectors[first] @ query
        if len(others) > len(first):
            certain = np.partition(scores, -k)[-k]
            first = others[bounds[others] >= certain]
            scores = self.vectors[first] @ query
        best = np.lexsort((self.ids[first], -scores))[:k]
        return self.ids[first[best]], scores[best]


def largest_products(
    vectors: DataFrame, queries: DataFrame, k: int, vectors_per_block: int = 16_384, queries_per_block: int = 1024
) -> DataFrame:
    """For each query the ``k`` vectors with the largest integer inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding, an array of whole numbers without nulls. Every query meets
    every vector of its own length but those with its own vec_id, in blocks of bounded size, each with
    a vector-approximation file. Ties go to the smaller vec_id. With fewer than ``k`` others all are returned;
    rows without a vec_id take no part. Scores must fit 64-bit integers.
    """
    ship_package(vectors.sparkSession)
    parts = max(1, -(-vectors.count() // vectors_per_block))
    asked = max(1, -(-queries.count() // queries_per_block))

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast("array<long>"),
            F.size("embedding").alias("length"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))).alias(other),
        )

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if block.num_rows and wanted.num_rows:
            file = ApproximationFile(block["vec_id"].to_numpy(), matrix(block["embedding"], np.int64))
            ids, asked_for = wanted["vec_id"].to_numpy(), matrix(wanted["embedding"], np.int64)
            for begin in range(0, len(ids), 128):
                bounds = file.bounds(asked_for[begin : begin + 128].astype(np.float64))
                for i, own in enumerate(bounds, begin):
                    best, scores = file.search(ids[i], asked_for[i], own, k)
                    found.append((np.full(len(best), ids[i]), best, scores))
        if not found:
            return FOUND.empty_table()
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], schema=FOUND)

    keys = ("length", "part", "question")
    found = (
        dealt(vectors, "part", parts, "question", asked)
        .groupBy(*keys)
        .cogroup(dealt(queries, "question", asked, "part", parts).select("vec_id", "embedding", *keys).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    return best_of_each(found, k, nearest_first=False)


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector, over components scaled to whole numbers."""
    vectors = (
        spark.read.parquet(f"{tables_dir}/embeddings.parquet")
        .where(is_finite())
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("embedding"))
    )
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
