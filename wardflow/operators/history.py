"""Every state that an admission went through while a change feed was applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.changes import DISCHARGE, KEY, PAYMENT, REKEY, place_changes

Tables = dict[str, DataFrame]

ORIGINAL = ["original_start_date", "original_ssn"]
#: What a change can set: the key, the cost or the end.
PARTS = ["key", "cost", "end"]


def applied_changes(t: Tables, changes: DataFrame) -> DataFrame:
    """One row per applied change: the original key of its admission, seq, kind, and the part of the state that it set.

    The parts are structs, so that an end set to null differs from an end that was not set.
    """
    found = place_changes(t, changes)
    key = F.struct(F.col("new_start_date").alias("start_date"), F.col("new_ssn").alias("ssn"))
    kinds = (
        (REKEY, found.rekeys.where("applied"), key.alias("key")),
        (PAYMENT, found.payments.where("visit_cost > 0"), F.struct("visit_cost").alias("cost")),
        (DISCHARGE, found.discharges, F.struct("end_date").alias("end")),
    )
    original = [F.col("adm_start_date").alias(ORIGINAL[0]), F.col("adm_ssn").alias(ORIGINAL[1])]
    parts = [
        rows.where("adm_start_date is not null").select(*original, "seq", F.lit(kind).alias("kind"), part)
        for kind, rows, part in kinds
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def admission_history(t: Tables, changes: DataFrame) -> DataFrame:
    """One row per admission and version: its key, cost and end after each applied change, with the change behind it.

    Admissions are known by their key in the admission table, whatever key they have later. Version 0 is the state there;
    of repeated rows the first in the order of all columns counts, nulls first. Refused changes make no version.

    Versions are counted within stretches of about a million seqs, so an admission with very many changes is spread over
    tasks. What a stretch begins with comes from one row for each earlier stretch.
    """
    columns = t["admission"].columns
    first = t["admission"].groupBy(*[F.col(k).alias(o) for k, o in zip(KEY, ORIGINAL)]).agg(F.min(F.struct(*columns)).alias("row"))
    field = F.col("row").getField
    stored = first.select(
        *ORIGINAL,
        F.struct(*[field(k).alias(k) for k in KEY]).alias("key"),
        F.struct(field("visit_cost").alias("visit_cost")).alias("cost"),
        F.struct(field("end_date").alias("end_date")).alias("end"),
    )
    # The stored state comes before any stretch of seqs.
    stretch = F.coalesce(F.shiftright("seq", 20), F.lit(-(1 << 60))).alias("stretch")
    states = stored.unionByName(applied_changes(t, changes), allowMissingColumns=True).select("*", stretch)

    latest = [F.max(F.when(F.col(x).isNotNull(), F.struct("seq", x))).getField(x).alias(x) for x in PARTS]
    stretches = states.groupBy(*ORIGINAL, "stretch").agg(F.count("*").alias("rows"), F.min("seq").alias("first"), *latest)
    order = Window.partitionBy(*ORIGINAL).orderBy("stretch")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    opening = stretches.select(
        *ORIGINAL,
        "stretch",
        F.sum("rows").over(earlier).alias("versions"),
        F.lead("first").over(order).alias("following"),
        *[F.last(x, ignorenulls=True).over(earlier).alias(f"{x}_before") for x in PARTS],
    )
    inside = Window.partitionBy(*ORIGINAL, "stretch").orderBy("seq")
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    counted = states.select(
        *ORIGINAL,
        "stretch",
        "seq",
        "kind",
        F.row_number().over(inside).alias("place"),
        F.lead("seq").over(inside).alias("next"),
        *[F.last(x, ignorenulls=True).over(so_far).alias(x) for x in PARTS],
    )
    now = {x: F.coalesce(x, f"{x}_before") for x in PARTS}
    return counted.join(opening, [*ORIGINAL, "stretch"]).select(
        *ORIGINAL,
        (F.coalesce("versions", F.lit(0)) + F.col("place") - 1).alias("version"),
        F.col("seq").alias("from_seq"),
        F.coalesce("next", "following").alias("to_seq"),
        "kind",
        *[now["key"].getField(k).alias(k) for k in KEY],
        now["cost"].getField("visit_cost").alias("visit_cost"),
        now["end"].getField("end_date").alias("end_date"),
    )
