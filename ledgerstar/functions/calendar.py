"""The calendar dimension: one row per day between two dates, both included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def calendar_columns(d: F.Column) -> list[F.Column]:
    """dim_date attributes of a date column: English names, ISO week, Monday = 0, weekend = 5 or 6.

    The fiscal year and quarter equal the calendar ones.
    """
    weekday = F.weekday(d)
    return [
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_iso"),
        weekday.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(weekday >= 5, 1).otherwise(0).alias("is_weekend"),
        F.year(d).alias("fiscal_year"),
        F.quarter(d).alias("fiscal_quarter"),
    ]


def calendar_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Build dim_date from ``start`` to ``end`` (yyyy-MM-dd, inclusive).

    The day list is generated on the executors from a one-row frame; a few thousand rows at most.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))
