"""Declared schemas of the star tables and the raw order feed."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(5, 2)

FACT_SALES = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("rep_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount_pct", PERCENT),
    T.StructField("line_total", MONEY),
    T.StructField("cost_total", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

ORDER_LINES = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("rep_id", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("discount_pct", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("registration_date", T.DateType()),
    T.StructField("credit_limit", T.DoubleType()),
])

DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit_cost", MONEY),
    T.StructField("list_price", MONEY),
    T.StructField("is_active", T.IntegerType()),
])

DIM_SALES_REP = T.StructType([
    T.StructField("rep_id", T.StringType()),
    T.StructField("rep_name", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("hire_date", T.DateType()),
])

FACT_BUDGET = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("budget_amount", MONEY),
    T.StructField("currency", T.StringType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("week_iso", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("fiscal_year", T.IntegerType()),
    T.StructField("fiscal_quarter", T.IntegerType()),
])

# Raw tables by file name.
RAW_TABLES = {
    "fact_sales": FACT_SALES,
    "order_lines": ORDER_LINES,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_sales_rep": DIM_SALES_REP,
    "fact_budget": FACT_BUDGET,
}

# Declared column defaults, applied only where a column is absent.
DEFAULTS = {
    "fact_sales": {"discount_pct": 0, "currency": "EUR"},
    "dim_customer": {"credit_limit": 0},
    "dim_product": {"is_active": 1},
    "fact_budget": {"currency": "EUR"},
}
