"""Helpers that the vector searches share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(embedding: str = "embedding") -> Column:
    """True for a vector that has components, all of them finite numbers."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & whole, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = np.asarray(column.flatten(), kind)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def best_of_each(found: DataFrame, k: int, nearest_first: bool) -> DataFrame:
    """The ``k`` best rows of each query with their rank from 1; ties go to the smaller vec_id."""
    order = F.col("score").asc() if nearest_first else F.col("score").desc()
    ranks = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", ranks).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
