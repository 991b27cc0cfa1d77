"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: bigint); component is its smallest node.

    Alternates two steps until nothing changes: every node passes its larger neighbours on to its
    smallest one, then every node passes its smaller neighbours on to the smallest. Each step keeps
    the components and flattens them towards stars, in a number of steps that grows with the
    logarithm of the graph. Links are stored after every round, so that a lost executor costs no
    more than one round. Self-links, repeated links and nulls do no harm.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # From here each row leads from a larger to a smaller node.
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        passed = (links.join(least, "a")
                  .select(F.explode(F.when(F.col("b") == F.col("least"), F.array(F.struct("a", "b")))
                                    .otherwise(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))).alias("l"))
                  .select("l.*"))
        links = passed.distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    """Row count and two order-free sums over all links; equal only if nothing changed."""
    return tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)")),
                           F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
