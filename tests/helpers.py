"""Helpers to build small typed tables and compare results as multisets."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wardflow.schemas import SCHEMAS

D = Decimal
T = dt.datetime


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def rows(df: DataFrame, *cols: str) -> collections.Counter:
    cols = cols or tuple(df.columns)
    return collections.Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
