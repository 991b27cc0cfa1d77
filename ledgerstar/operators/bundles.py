"""Sets of items that occur together in baskets, grown item by item.

A set can't be in more baskets than any of its parts. So sets of n items are only made, in the baskets that hold
them, from two frequent sets of n - 1 that differ in their last item; what falls below the limit is not grown
any further. There are as many rounds as the largest frequent set has items. Each round's occurrences are
checkpointed, which also keeps the plan of the next one short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.operators.pairs import frequent_basket_items
from ledgerstar.session import checkpoint_root


def frequent_sets(lines: DataFrame, basket: str, item: str, min_support: int) -> DataFrame:
    """(items, support): every set of one or more items that ``min_support`` baskets hold in full, in ascending
    order of its items. Repeated items of a basket count once."""
    checkpoint_root(lines.sparkSession)
    found = (frequent_basket_items(lines, basket, item, min_support)
             .select(F.col(basket).alias("_basket"), F.array().cast("array<string>").alias("_first"), F.col(item).alias("_last")).checkpoint())
    counted = lambda sets: sets.groupBy("_first", "_last").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_support)
    levels = [counted(found)]
    while not found.isEmpty():
        others = found.select(*(F.col(c).alias(f"{c}2") for c in found.columns))
        grown = found.join(others, (F.col("_basket") == F.col("_basket2")) & (F.col("_first") == F.col("_first2")) & (F.col("_last") < F.col("_last2")))
        grown = grown.select("_basket", F.array_append("_first", F.col("_last")).alias("_first"), F.col("_last2").alias("_last")).checkpoint()
        frequent = counted(grown).checkpoint()
        levels.append(frequent)
        found = grown.join(frequent, ["_first", "_last"], "left_semi").select(*found.columns).checkpoint()
    return reduce(DataFrame.unionByName, levels).select(F.array_append("_first", F.col("_last")).alias("items"), "support")
