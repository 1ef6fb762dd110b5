"""Gapless consecutive numbering of rows in a global order, without one-partition windows.

A ``row_number`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned on the order columns and sorted within each
partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position in the
lower 33). Only the per-partition row counts, one row per partition, are
prefix-summed, and the offsets join back to the rows. The ranged rows are
checkpointed first, so that the counts and the positions come from one
materialisation even if range bounds would be sampled differently on a re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: list[str], first: F.Column | int = 1, name: str = "n") -> DataFrame:
    """Add column ``name`` numbering rows ``first, first+1, ...`` in ascending ``order_by``.

    ``first`` may be a column (for example a scalar taken from a one-row aggregate
    joined in beforehand) or an integer. Ties in ``order_by`` get distinct numbers in
    an unspecified order; give a total order to make the numbering unique.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in order_by])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    pos = F.col("_row_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    first_col = F.lit(first) if isinstance(first, int) else first
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (first_col + F.col("_offset") + pos).cast("bigint"))
        .drop("_part", "_offset", "_row_tag")
    )
