"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it is linked with, for every node in `links`.

    `links` has columns `a` and `b`.  Each round, every node and its current root take the
    smallest label among the node's neighbours, then labels are followed one step further, so
    the number of rounds grows with the logarithm of a component's length.  The graph stays
    distributed; rounds are cut off from each other by checkpoints.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")).checkpoint()
    while True:
        own = labels.select(F.col("node").alias("a"), F.col("component").alias("root"))
        near = labels.select(F.col("node").alias("b"), F.col("component").alias("offer"))
        offers = both.join(near, "b").select("a", "offer").groupBy("a").agg(F.min("offer").alias("offer"))
        offers = own.join(offers, "a").filter("offer < root")
        offers = offers.select(F.explode(F.array("a", "root")).alias("node"), "offer")
        lowest = offers.groupBy("node").agg(F.min("offer").alias("offer")).checkpoint()
        if lowest.isEmpty():
            return labels
        hooked = labels.join(lowest, "node", "left").select(
            "node", F.least("component", "offer").alias("component")).checkpoint()
        further = hooked.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = hooked.join(further, "component").select("node", F.col("further").alias("component")).checkpoint()
