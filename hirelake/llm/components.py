"""Connected components of a link table, found with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.sources.paths import fresh_folder
from hirelake.sources.staging import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each step gives a node the smallest label among its neighbours, then the
    label that label itself has, so the steps grow with the logarithm of a
    component's width. Every step is written to the shared folder, so a lost
    executor costs a re-read.
    """
    spark = links.sparkSession
    links = links.where("a <> b").distinct()
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = materialize(both, fresh_folder(spark, "links"))
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")
    )
    labels = materialize(labels, fresh_folder(spark, "labels"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, labels.node == near.a).select(
            "node", "component", F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jumped"))
        step = materialize(
            closer.join(jump, "next").select(
                "node", F.col("jumped").alias("component"), (F.col("jumped") < F.col("component")).alias("moved")
            ),
            fresh_folder(spark, "labels"),
        )
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
