"""Bounded training samples and the fold that is never learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def sample_texts(docs: DataFrame, chosen: DataFrame, bound: int) -> DataFrame:
    """The texts of at most ``bound`` chosen doc_ids, with the other columns of ``chosen``.

    The chosen rows are few by their bound and are therefore broadcast. Which ones are taken depends on
    their ids alone, so a repeated run learns the same.
    """
    picked = chosen.orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id").limit(bound)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
