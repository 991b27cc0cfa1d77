"""Tables partitioned by year and month of which single months can be replaced.

Each write is a version (``ledgerstar.sources.versioned``) with the replaced months only. A small index,
itself a versioned table, names the version that holds each month. It is written last: a job that stops
before leaves the table as it was, and the files of other months are never touched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstar.sources.versioned import read_latest, write_version

Month = tuple[int | None, int | None]
_INDEX = "_months"


def in_months(months: list[Month]) -> Column:
    """Whether year and month are among ``months``; as literals, so that only their folders are read."""
    return reduce(lambda found, month: found | (F.col("year").eqNullSafe(month[0]) & F.col("month").eqNullSafe(month[1])),
                  months, F.lit(False))


def read_months(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame | None:
    """The table's current months, or None when nothing was stored yet."""
    index = read_latest(spark, f"{table_dir}/{_INDEX}")
    if index is None:
        return None
    held: dict[str, list[Month]] = {}
    for row in index.collect():  # one row per month
        held.setdefault(row["version"], []).append((row["year"], row["month"]))
    parts = [spark.read.schema(schema).parquet(f"{table_dir}/{version}").where(in_months(months))
             for version, months in sorted(held.items())]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_months(df: DataFrame, table_dir: str, replaced: list[Month] | None, sort_within: list[str]) -> str:
    """Store ``df`` as the content of the ``replaced`` months (None: of the whole table); returns the version's path.

    A replaced month without rows in ``df`` is empty afterwards.
    """
    spark = df.sparkSession
    index = None if replaced is None else read_latest(spark, f"{table_dir}/{_INDEX}")
    kept = [] if index is None else [tuple(r) for r in index.select("year", "month", "version").where(~in_months(replaced)).collect()]
    path = write_version(df, table_dir, ["year", "month"], sort_within)
    written = spark.read.schema(df.schema).parquet(path).select("year", "month").distinct().collect()
    rows = kept + [(r["year"], r["month"], path.rpartition("/")[2]) for r in written]
    write_version(spark.createDataFrame(rows, "year int, month int, version string").coalesce(1), f"{table_dir}/{_INDEX}")
    return path
