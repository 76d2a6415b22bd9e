"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termselect.plans.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns node and component (its smallest node).

    ``links`` has one row per link with columns a and b. Every round a node takes
    the smallest label among its neighbours and then that label's own label, so
    labels travel twice as far each round. Rounds end when no label changes. Each
    round's labels are written to the checkpoint folder.
    """
    ways = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")))
    while True:
        near = ways.join(labels, ways["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        labels = materialize(lower.join(above, "label").select("node", "old", F.least("label", "next").alias("component")))
        if labels.where("old <> component").isEmpty():
            return labels.select("node", "component")
