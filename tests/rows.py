"""Small hand-built star tables for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.sources import schema as S
from ledgerstar.sources.tables import Star
from ledgerstar.functions.calendar import calendar_dimension

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def line(invoice_id="RE1", invoice_date="2024-01-15", customer_id="K1", product_id="A1", rep_id="V1",
         quantity=1, unit_price="10.00", discount_pct="0.00", line_total=None, cost_total="5.00",
         currency="EUR", recorded_at=None) -> tuple:
    d = dt.date.fromisoformat(invoice_date) if invoice_date else None
    price = Decimal(unit_price)
    total = Decimal(line_total) if line_total is not None else (price * quantity).quantize(Decimal("0.01"))
    return (invoice_id, d, int(d.strftime("%Y%m%d")) if d else None, customer_id, product_id, rep_id, quantity,
            price, Decimal(discount_pct) if discount_pct is not None else None, total,
            Decimal(cost_total) if cost_total is not None else None, currency, recorded_at or T0)


def sales(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, S.FACT_SALES)


def customers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows of (customer_id, customer_name, country_code, segment, city)."""
    full = [(cid, name, None, city, cc, "Nord", seg, dt.date(2023, 1, 1), 1000.0) for cid, name, cc, seg, city in rows]
    return spark.createDataFrame(full, S.DIM_CUSTOMER)


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows of (product_id, product_name, category, is_active)."""
    full = [(pid, name, cat, "Sub", "Brand", Decimal("5.00"), Decimal("10.00"), act) for pid, name, cat, act in rows]
    return spark.createDataFrame(full, S.DIM_PRODUCT)


def reps(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows of (rep_id, rep_name, region)."""
    full = [(rid, name, "Team", region, dt.date(2020, 1, 1)) for rid, name, region in rows]
    return spark.createDataFrame(full, S.DIM_SALES_REP)


def star(spark: SparkSession, sales_df: DataFrame, customers_df=None, products_df=None, reps_df=None,
         budget_df=None) -> Star:
    return Star(sales=sales_df,
                customers=customers_df if customers_df is not None else customers(spark, [("K1", "Kunde", "DE", "Enterprise", "Ulm")]),
                products=products_df if products_df is not None else products(spark, [("A1", "Produkt", "Cat", 1)]),
                reps=reps_df if reps_df is not None else reps(spark, [("V1", "Rep", "DE-Nord")]),
                budget=budget_df if budget_df is not None else spark.createDataFrame([], S.FACT_BUDGET),
                dates=calendar_dimension(spark, "2024-01-01", "2025-12-31"))
