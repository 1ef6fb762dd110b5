"""Connected components of a large set of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked id (columns a and b of ``links``) with the smallest id that it reaches: id, component.

    Every round hangs each component onto its smallest neighbour and follows the chains that arise to their
    end, so rounds grow with the logarithm of the longest path. Lineage is cut each round by a stored table.
    """
    labels = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("component", F.col("id"))
    edges = stored(links.select("a", "b"), "components")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("old")).agg(F.min("b").alias("near"))
        parents = stored(both.select("old", F.least("old", "near").alias("new")), "components")
        while True:
            above = parents.select(F.col("old").alias("new"), F.col("new").alias("top"))
            jumped = parents.join(above, "new").select("old", F.col("top").alias("new"), (F.col("top") != F.col("new")).alias("moved"))
            jumped = stored(jumped, "components")
            parents = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        renamed = labels.join(parents, labels.component == parents.old, "left")
        labels = stored(renamed.select("id", F.coalesce("new", "component").alias("component")), "components")
        for end in ("a", "b"):
            edges = edges.join(parents, edges[end] == parents.old).drop(end, "old").withColumnRenamed("new", end)
        edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    return labels
