"""Connected components of a link table, without collecting links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: (id, component).

    ``links`` has two long columns a and b. In each round every node takes the
    smallest label among its own and its neighbours', then the label of that label,
    so labels travel in growing jumps. Rounds end when no label changes. Nodes with
    very many links are safe: labels are joined to links (a join that can be split)
    and only minima are grouped.
    """
    there = links.where("a <> b").select("a", "b")
    edges = materialize(there.union(there.select("b", "a")).distinct(), "links")
    labels = materialize(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    before = None
    while (total := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]) != before:
        before = total
        offered = edges.join(labels, F.col("a") == F.col("id")).select(F.col("b").alias("id"), "component")
        nearest = materialize(offered.union(labels).groupBy("id").agg(F.min("component").alias("component")), "labels")
        ahead = nearest.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = materialize(nearest.join(ahead, "component").select("id", F.col("next").alias("component")), "labels")
    return labels
