"""Exact whole-table orderings without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row to one task. For frames that grow
with the data (all customers, all products) the operators here instead:

1. range-partition the frame on the sort key and sort each range locally,
2. checkpoint it, so that the counting pass and the numbering pass see the same cut points
   (range cut points come from sampling and are otherwise not guaranteed to repeat),
3. count (or sum) each range — one row per range — and turn those into prefix offsets,
4. add the offset of a row's range to its position (or running sum) inside the range.

The offset table has one row per range, so broadcasting it is bounded by the range count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _ranges(df: DataFrame, ranges: int | None) -> int:
    if ranges:
        return ranges
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def _range_sorted(df: DataFrame, order: list[Column], ranges: int | None) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return (df.repartitionByRange(_ranges(df, ranges), *order)
            .sortWithinPartitions(*order)
            .checkpoint(eager=True))


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in the order ``order`` and ``<name>_total`` = row count.

    ``order`` must be a strict total order (end it with a unique key), otherwise positions of tied
    rows are arbitrary.
    """
    ranged = (_range_sorted(df, order, ranges)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy()).alias(f"{name}_total"))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_offset") + F.col("_idx"))
            .drop("_range", "_idx", "_offset"))


def ntile_of_position(position: Column, total: Column, tiles: int) -> Column:
    """The SQL NTILE bucket (1-based) of a 0-based position among ``total`` rows.

    Buckets are consecutive and differ in size by at most one, the larger ones first.
    """
    q = F.floor(total / tiles)
    r = total % tiles
    big = r * (q + 1)
    return (F.when(position < big, F.floor(position / (q + 1)) + 1)
            .otherwise(r + F.floor((position - big) / q) + 1)).cast("int")


def with_ntile(df: DataFrame, order: list[Column], tiles: int, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name`` = NTILE(tiles) over ``order`` computed over range partitions."""
    pos = f"_{name}_pos"
    return (with_global_position(df, order, pos, ranges)
            .withColumn(name, ntile_of_position(F.col(pos), F.col(f"{pos}_total"), tiles))
            .drop(pos, f"{pos}_total"))


def with_running_total_desc(df: DataFrame, value: str, name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name`` = Σ ``value`` over all rows whose value is ≥ this row's (ties share one total),
    and ``<name>_grand`` = Σ ``value`` over all rows.

    Range partitioning on the value alone keeps equal values in one range, so the RANGE frame
    inside a range plus the sum of all earlier ranges is the whole-table running total.
    """
    order = [F.col(value).desc()]
    ranged = _range_sorted(df, order, ranges).withColumn("_range", F.spark_partition_id())
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_s"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", F.sum("_s").over(before).alias("_before"),
                          F.sum("_s").over(Window.partitionBy()).alias(f"{name}_grand"))
    inside = F.sum(value).over(Window.partitionBy("_range").orderBy(F.col(value).desc()))
    zero = F.lit(0).cast(df.schema[value].dataType)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.coalesce(F.col("_before"), zero) + inside)
            .drop("_range", "_before"))


def top_k_per_group(df: DataFrame, group: list[str | Column], order: list[Column], k: int,
                    rank_name: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` (row_number, no gaps).

    Spark plans the rank filter as a WindowGroupLimit, so each task keeps at most ``k`` rows per
    group before the final window.
    """
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    name = rank_name or "_rank"
    out = df.withColumn(name, rn).where(F.col(name) <= k)
    return out if rank_name else out.drop(name)
