"""Typed reads of the star tables and the ``Star`` holder passed to the reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.session import size_shuffles
from ledgerstar.sources import schema as S

CALENDAR_START = "2024-01-01"
CALENDAR_END = "2025-12-31"


def read_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema.

    Parquet and ORC are read with the schema so that the scan fails loudly on a type change and
    prunes columns; CSV files are read with a header, UTF-8 and FAILFAST.
    """
    declared = S.RAW_TABLES.get(name) or {"dim_date": S.DIM_DATE}.get(name)
    if declared is None:
        raise KeyError(f"unknown table {name!r}")
    reader = spark.read.schema(declared)
    if fmt == "csv":
        return reader.option("header", True).option("encoding", "UTF-8").option("mode", "FAILFAST").csv(path)
    return reader.format(fmt).load(path)


STAR_TABLES = {"sales": "fact_sales", "customers": "dim_customer", "products": "dim_product",
               "reps": "dim_sales_rep", "budget": "fact_budget", "order_lines": "order_lines"}


class Star:
    """The star schema as lazy DataFrames.

    Frames are given directly or loaded on first use by ``loader(role)``, so a report that needs
    two tables never lists the files of the other four.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame | None):
        self._loader = loader
        self._frames = {k: v for k, v in frames.items() if v is not None}

    def _get(self, role: str) -> DataFrame:
        if role not in self._frames:
            if self._loader is None:
                raise AttributeError(f"star has no {role} table")
            self._frames[role] = self._loader(role)
        return self._frames[role]

    sales = property(lambda self: self._get("sales"))
    customers = property(lambda self: self._get("customers"))
    products = property(lambda self: self._get("products"))
    reps = property(lambda self: self._get("reps"))
    budget = property(lambda self: self._get("budget"))
    dates = property(lambda self: self._get("dates"))
    order_lines = property(lambda self: self._get("order_lines"))

    def with_sales(self, sales: DataFrame) -> "Star":
        return Star(self._loader, **{**self._frames, "sales": sales})


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_star(spark: SparkSession, base_dir: str) -> Star:
    """The star whose raw tables lie under ``base_dir`` (``<name>.parquet`` each), read on first use, with the calendar.

    Reading the sales lines makes the session's shuffles large enough for them.
    """
    from ledgerstar.functions.calendar import calendar_dimension

    def load(role: str) -> DataFrame:
        if role == "dates":
            return calendar_dimension(spark, CALENDAR_START, CALENDAR_END)
        if role == "sales":
            return read_sales(spark, base_dir)
        name = STAR_TABLES[role]
        return read_table(spark, name, table_path(base_dir, name))

    return Star(load)


def read_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = read_table(spark, "fact_sales", table_path(base_dir, "fact_sales"))
    size_shuffles(spark, sales.count())
    return sales
