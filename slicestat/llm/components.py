"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicestat.plans.tables import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach: (node, label).

    Each pass takes the smallest label among a node's neighbours, offers it to the node and to
    the node's present label, and then follows labels one step, so that long chains shorten by
    half. Every pass is written to the checkpoint folder; the loop ends when no label changes.
    """
    both = materialise(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialise(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")))
    total = None
    while True:
        found = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if found == total:
            return labels
        total = found
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near")).join(labels, "node")
        )
        offers = near.select(F.explode(F.array(
            F.struct("node", F.least("near", "label").alias("label")),
            F.struct(F.col("label").alias("node"), F.least("near", "label").alias("label")),
        )).alias("offer")).select("offer.*")
        offered = materialise(offers.groupBy("node").agg(F.min("label").alias("label")))
        step = offered.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = materialise(offered.join(step, "label").select("node", F.col("next").alias("label")))
