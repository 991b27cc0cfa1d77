"""Sets of nodes that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.session import checkpoint_root


def connected_sets(links: DataFrame) -> DataFrame:
    """(node, first): each node of the links (a, b) with the smallest node that it is connected to.

    In every round a node takes the smallest name known to its neighbours, and then the name that this one
    has itself, so names travel further with each round. Rounds end when no name changes. Each is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("first")).checkpoint()
    while True:
        near = (both.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("first").alias("_near")))
        taken = names.join(near, "node").select("node", F.col("first").alias("_old"), F.least("first", "_near").alias("_new"))
        own = names.select(F.col("node").alias("_new"), F.col("first").alias("_further"))
        found = taken.join(own, "_new").select("node", "_old", F.least("_new", "_further").alias("first")).checkpoint()
        names = found.select("node", "first")
        if found.where("first <> _old").isEmpty():
            return names
