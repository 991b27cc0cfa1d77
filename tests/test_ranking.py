"""The range-partitioned orderings equal Spark's single-partition window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerstar.operators.ranking import ntile_of_position, top_k_per_group, with_ntile, with_running_total_desc


def _frame(spark, n, distinct_values, seed):
    rnd = random.Random(seed)
    rows = [(f"K{i:05d}", rnd.randrange(distinct_values)) for i in range(n)]
    return spark.createDataFrame(rows, "id string, v long")


@pytest.mark.parametrize("n,distinct_values,ranges", [(1, 1, 3), (4, 2, 2), (97, 5, 4), (1000, 1000, 7), (503, 3, 16)])
def test_ntile_equals_native(spark, n, distinct_values, ranges):
    df = _frame(spark, n, distinct_values, n)
    order = [F.col("v").desc(), F.col("id").asc()]
    mine = with_ntile(df, order, 5, "t", ranges).select("id", "t")
    native = df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("t"))
    assert sorted(mine.collect()) == sorted(native.collect())


@pytest.mark.parametrize("n,distinct_values,ranges", [(1, 1, 2), (50, 3, 4), (400, 400, 8), (300, 7, 16)])
def test_running_total_equals_native_range_frame(spark, n, distinct_values, ranges):
    df = _frame(spark, n, distinct_values, n + 1)
    mine = with_running_total_desc(df, "v", "cum", ranges).select("id", "cum", "cum_grand")
    native = df.select("id", F.sum("v").over(Window.orderBy(F.col("v").desc())).alias("cum"),
                       F.sum("v").over(Window.partitionBy()).alias("cum_grand"))
    assert sorted(mine.collect()) == sorted(native.collect())


def test_ntile_formula_matches_sql_bucket_sizes(spark):
    for total in range(1, 23):
        df = spark.range(total).select(F.col("id").alias("pos"), F.lit(total).cast("long").alias("n"))
        tiles = [r.t for r in df.select(ntile_of_position(F.col("pos"), F.col("n"), 5).alias("t")).orderBy("pos").collect()]
        sizes = [tiles.count(k) for k in range(1, 6) if tiles.count(k)]
        assert tiles == sorted(tiles) and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_top_k_per_group_keeps_null_group(spark):
    df = spark.createDataFrame([(None, "a", 3), (None, "b", 2), ("x", "c", 1)], "g string, k string, v int")
    out = top_k_per_group(df, ["g"], [F.col("v").desc()], 1).collect()
    assert sorted((r.g or "", r.k) for r in out) == [("", "a"), ("x", "c")]
