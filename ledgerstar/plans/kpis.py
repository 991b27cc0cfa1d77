"""Executive KPIs and fact-only monthly, daily and invoice-level reports.

These read only the sales fact. Global results (the KPI row, the daily z-scores) are reduced with
partial aggregation first; the one whole-table window, over daily revenue, sees one row per
calendar day with sales, which is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.measures import (
    dbl, discount_band, discount_band_order, month_text, profit_sum, round_half_away, rounded_pct,
    rounded_ratio, sorted_small, sql_round, sql_rounded_pct, sql_rounded_ratio,
)
from ledgerstar.operators.aggregates import aggregate_with_distincts
from ledgerstar.sources.tables import read_star


def executive_kpis(sales: DataFrame, currency: str = "EUR") -> DataFrame:
    """Seven headline figures as (kpi, value, unit) rows from a single aggregation of the lines.

    With no lines the counts are 0 and the other values null.
    """
    g = aggregate_with_distincts(sales, [], [F.sum("line_total").alias("rev"), profit_sum().alias("gp")],
                                 {"orders": "invoice_id", "customers": "customer_id", "products": "product_id"})
    rows = [
        ("Total Revenue", round_half_away(dbl("rev"), 2), currency),
        ("Gross Profit", round_half_away(dbl("gp"), 2), currency),
        ("Gross Margin %", rounded_pct("gp", "rev", 1), "%"),
        ("Total Orders", dbl("orders"), "count"),
        ("Active Customers", dbl("customers"), "count"),
        ("Avg Order Value", rounded_ratio("rev", "orders", 2), currency),
        ("Products Sold", dbl("products"), "count"),
    ]
    structs = [F.struct(F.lit(k).alias("kpi"), v.alias("value"), F.lit(u).alias("unit")) for k, v, u in rows]
    return g.select(F.inline(F.array(*structs)))


EXECUTIVE_KPIS_SQL = f"""
WITH g AS (SELECT sum(line_total) AS rev, sum(line_total - cost_total) AS gp, count(DISTINCT invoice_id) AS orders,
                  count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products FROM fact_sales)
SELECT 'Total Revenue' AS kpi, {sql_round('CAST(rev AS DOUBLE)', 2)} AS value, 'EUR' AS unit FROM g
UNION ALL SELECT 'Gross Profit', {sql_round('CAST(gp AS DOUBLE)', 2)}, 'EUR' FROM g
UNION ALL SELECT 'Gross Margin %', {sql_rounded_pct('gp', 'rev', 1)}, '%' FROM g
UNION ALL SELECT 'Total Orders', CAST(orders AS DOUBLE), 'count' FROM g
UNION ALL SELECT 'Active Customers', CAST(customers AS DOUBLE), 'count' FROM g
UNION ALL SELECT 'Avg Order Value', {sql_rounded_ratio('rev', 'orders', 2)}, 'EUR' FROM g
UNION ALL SELECT 'Products Sold', CAST(products AS DOUBLE), 'count' FROM g
"""


def month_over_month(sales: DataFrame) -> DataFrame:
    """Monthly revenue, profit, orders, buyers and order value with growth against the previous month row."""
    m = aggregate_with_distincts(sales.withColumn("month", month_text()), ["month"],
                                 [F.sum("line_total").alias("rev"), profit_sum().alias("gp")],
                                 {"orders": "invoice_id", "customers": "customer_id"})
    prev = F.lag("rev").over(Window.orderBy("month"))
    return (m.withColumn("prev", prev)
            .select("month", round_half_away(dbl("rev"), 2).alias("revenue"), round_half_away(dbl("gp"), 2).alias("profit"),
                    "orders", "customers", rounded_ratio("rev", "orders", 2).alias("aov"),
                    dbl("prev").alias("prev_month_revenue"),
                    rounded_pct(F.col("rev") - F.col("prev"), "prev", 1).alias("mom_growth_pct"))
            .transform(sorted_small, "month"))


MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT strftime(invoice_date, '%Y-%m') AS month, sum(line_total) AS rev, sum(line_total - cost_total) AS gp,
                  count(DISTINCT invoice_id) AS orders, count(DISTINCT customer_id) AS customers
           FROM fact_sales GROUP BY 1),
l AS (SELECT *, lag(rev) OVER (ORDER BY month) AS prev FROM m)
SELECT month, {sql_round('CAST(rev AS DOUBLE)', 2)} AS revenue, {sql_round('CAST(gp AS DOUBLE)', 2)} AS profit,
       CAST(orders AS BIGINT) AS orders, CAST(customers AS BIGINT) AS customers,
       {sql_rounded_ratio('rev', 'orders', 2)} AS aov, CAST(prev AS DOUBLE) AS prev_month_revenue,
       {sql_rounded_pct('rev - prev', 'prev', 1)} AS mom_growth_pct
FROM l ORDER BY month
"""


def daily_revenue(sales: DataFrame) -> DataFrame:
    """(day, revenue) for every invoice date with at least one line."""
    return sales.groupBy(F.col("invoice_date").alias("day")).agg(F.sum("line_total").alias("rev"))


def flag_anomalies(daily: DataFrame, warn: float = 1.5, anomaly: float = 2.0, limit: int | None = 20) -> DataFrame:
    """z-scores of daily revenue against the mean and population deviation of all days; keeps |z| > warn.

    ``daily`` has one row per day (``day``, ``rev``), so the whole-frame window is calendar-bounded.
    A zero deviation yields no rows.
    """
    whole = Window.partitionBy()
    scored = (daily.withColumn("mean", F.avg(dbl("rev")).over(whole))
              .withColumn("total", F.sum("rev").over(whole)).withColumn("days", F.count("rev").over(whole))
              .withColumn("sd", F.stddev_pop(dbl("rev")).over(whole))
              .withColumn("z", F.try_divide(dbl("rev") - F.col("mean"), F.col("sd"))))
    flagged = scored.where(F.abs("z") > warn)
    out = flagged.orderBy(F.abs("z").desc(), F.col("day").asc())
    if limit is not None:
        out = out.limit(limit)
    return out.select("day", round_half_away(dbl("rev"), 2).alias("revenue"),
                      rounded_ratio("total", "days", 2).alias("avg_daily"), round_half_away("z", 2).alias("z_score"),
                      F.when(F.abs("z") > anomaly, "ANOMALY").otherwise("WARNING").alias("status"))


def revenue_anomalies(sales: DataFrame, warn: float = 1.5, anomaly: float = 2.0, limit: int = 20) -> DataFrame:
    """The ``limit`` sales days furthest from the mean daily revenue (|z| > warn), flagged WARNING or ANOMALY."""
    return flag_anomalies(daily_revenue(sales), warn, anomaly, limit)


REVENUE_ANOMALIES_SQL = f"""
WITH d AS (SELECT invoice_date AS day, CAST(sum(line_total) AS DOUBLE) AS rev FROM fact_sales GROUP BY 1),
s AS (SELECT *, avg(rev) OVER () AS mean, stddev_pop(rev) OVER () AS sd FROM d),
z AS (SELECT *, (rev - mean) / NULLIF(sd, 0) AS z FROM s)
SELECT day, {sql_round('rev', 2)} AS revenue, {sql_round('mean', 2)} AS avg_daily, {sql_round('z', 2)} AS z_score,
       CASE WHEN abs(z) > 2 THEN 'ANOMALY' ELSE 'WARNING' END AS status
FROM z WHERE abs(z) > 1.5 ORDER BY abs(z) DESC, day LIMIT 20
"""


def order_velocity(sales: DataFrame) -> DataFrame:
    """Monthly orders, order value, distinct products per order and buyers, from lines rolled up to orders.

    An order is a (month, customer, invoice) group; its items are its distinct products.
    """
    orders = (sales.groupBy(month_text().alias("month"), "customer_id", "invoice_id")
              .agg(F.sum("line_total").alias("value"), F.count_distinct("product_id").alias("items")))
    m = (orders.groupBy("month")
         .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("value").alias("rev"), F.sum("items").alias("items"),
              F.count_distinct("customer_id").alias("unique_buyers")))
    return (m.select("month", "total_orders", rounded_ratio("rev", "total_orders", 2).alias("avg_order_value"),
                     rounded_ratio("items", "total_orders", 1).alias("avg_items_per_order"),
                     "unique_buyers", round_half_away(dbl("rev"), 2).alias("total_revenue"))
            .transform(sorted_small, "month"))


ORDER_VELOCITY_SQL = f"""
WITH o AS (SELECT strftime(invoice_date, '%Y-%m') AS month, customer_id, invoice_id, sum(line_total) AS value,
                  count(DISTINCT product_id) AS items FROM fact_sales GROUP BY 1, 2, 3)
SELECT month, CAST(count(*) AS BIGINT) AS total_orders, {sql_rounded_ratio('sum(value)', 'count(*)', 2)} AS avg_order_value,
       {sql_rounded_ratio('sum(items)', 'count(*)', 1)} AS avg_items_per_order,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_buyers, {sql_round('CAST(sum(value) AS DOUBLE)', 2)} AS total_revenue
FROM o GROUP BY month ORDER BY month
"""


def discount_impact(sales: DataFrame, low: float = 10, high: float = 20) -> DataFrame:
    """Lines, revenue, profit, margin and discount given per discount band (null discounts fall in the top band)."""
    g = (sales.groupBy(discount_band("discount_pct", low, high).alias("discount_band"))
         .agg(F.count(F.lit(1)).alias("line_items"), F.sum("line_total").alias("rev"), profit_sum().alias("gp"),
              F.sum(F.col("quantity") * F.col("unit_price") * F.col("discount_pct")).alias("disc")))
    return (g.select("discount_band", "line_items", round_half_away(dbl("rev"), 2).alias("revenue"),
                     round_half_away(dbl("gp"), 2).alias("gross_profit"),
                     rounded_pct("gp", "rev", 1).alias("margin_pct"),
                     rounded_ratio("disc", F.lit(100), 2).alias("discount_amount_given"))
            .transform(sorted_small, discount_band_order("discount_band")))


DISCOUNT_IMPACT_SQL = f"""
WITH g AS (
  SELECT CASE WHEN discount_pct = 0 THEN 'No Discount' WHEN discount_pct <= 10 THEN '1-10%'
              WHEN discount_pct <= 20 THEN '11-20%' ELSE '21%+' END AS discount_band,
         count(*) AS line_items, sum(line_total) AS rev, sum(line_total - cost_total) AS gp,
         sum(quantity * unit_price * discount_pct) AS disc, min(discount_pct) AS lo
  FROM fact_sales GROUP BY 1)
SELECT discount_band, CAST(line_items AS BIGINT) AS line_items, {sql_round('CAST(rev AS DOUBLE)', 2)} AS revenue,
       {sql_round('CAST(gp AS DOUBLE)', 2)} AS gross_profit, {sql_rounded_pct('gp', 'rev', 1)} AS margin_pct,
       {sql_rounded_ratio('disc', '100', 2)} AS discount_amount_given
FROM g
"""


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """Headline measures per month: revenue, profit, margin, orders, buyers, products, units, order value."""
    m = aggregate_with_distincts(
        sales.withColumn("y", F.year("invoice_date")).withColumn("month", F.month("invoice_date")), ["y", "month"],
        [F.sum("line_total").alias("rev"), profit_sum().alias("gp"), F.sum("quantity").alias("units")],
        {"orders": "invoice_id", "active_customers": "customer_id", "products_sold": "product_id"})
    return kpi_columns(m).transform(sorted_small, "year", "month")


def kpi_columns(m: DataFrame) -> DataFrame:
    """Final columns of the monthly KPI table from (y, month, rev, gp, orders, active_customers,
    products_sold, units)."""
    return m.select(F.col("y").cast("string").alias("year"), "month", dbl("rev").alias("revenue"),
                    dbl("gp").alias("gross_profit"), rounded_pct("gp", "rev", 1).alias("margin_pct"),
                    "orders", "active_customers", "products_sold", F.col("units").cast("bigint").alias("units_sold"),
                    rounded_ratio("rev", "orders", 2).alias("avg_order_value"))


MONTHLY_KPIS_SQL = f"""
WITH m AS (SELECT year(invoice_date) AS y, month(invoice_date) AS mo, sum(line_total) AS rev,
                  sum(line_total - cost_total) AS gp, count(DISTINCT invoice_id) AS orders,
                  count(DISTINCT customer_id) AS active_customers, count(DISTINCT product_id) AS products_sold,
                  sum(quantity) AS units
           FROM fact_sales GROUP BY 1, 2)
SELECT CAST(y AS VARCHAR) AS year, CAST(mo AS INTEGER) AS month, CAST(rev AS DOUBLE) AS revenue,
       CAST(gp AS DOUBLE) AS gross_profit, {sql_rounded_pct('gp', 'rev', 1)} AS margin_pct,
       CAST(orders AS BIGINT) AS orders, CAST(active_customers AS BIGINT) AS active_customers,
       CAST(products_sold AS BIGINT) AS products_sold, CAST(units AS BIGINT) AS units_sold,
       {sql_rounded_ratio('rev', 'orders', 2)} AS avg_order_value
FROM m ORDER BY y, mo
"""


def invoice_summary(sales: DataFrame) -> DataFrame:
    """One row per invoice: earliest date, smallest non-null customer, lines, units, products, revenue, profit."""
    return (sales.groupBy("invoice_id")
            .agg(F.min("invoice_date").alias("invoice_date"), F.min("customer_id").alias("customer_id"),
                 F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("product_id").alias("distinct_products"),
                 dbl(F.sum("line_total")).alias("revenue"), dbl(profit_sum()).alias("gross_profit")))


INVOICE_SUMMARY_SQL = """
SELECT invoice_id, min(invoice_date) AS invoice_date, min(customer_id) AS customer_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products,
       CAST(sum(line_total) AS DOUBLE) AS revenue, CAST(sum(line_total - cost_total) AS DOUBLE) AS gross_profit
FROM fact_sales GROUP BY invoice_id
"""


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """Invoices and revenue per basket size (distinct products on the invoice), with the share of invoices."""
    per = (sales.groupBy("invoice_id")
           .agg(F.count_distinct("product_id").alias("basket_size"), F.sum("line_total").alias("rev")))
    g = per.groupBy("basket_size").agg(F.count(F.lit(1)).alias("invoices"), F.sum("rev").alias("rev"))
    return (g.select(F.col("basket_size").cast("bigint").alias("basket_size"), "invoices", dbl("rev").alias("revenue"),
                     rounded_pct("invoices", F.sum("invoices").over(Window.partitionBy()), 1).alias("share_pct"))
            .transform(sorted_small, "basket_size"))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH per AS (SELECT invoice_id, count(DISTINCT product_id) AS basket_size, sum(line_total) AS rev FROM fact_sales GROUP BY 1),
g AS (SELECT basket_size, count(*) AS invoices, sum(rev) AS rev FROM per GROUP BY 1)
SELECT CAST(basket_size AS BIGINT) AS basket_size, CAST(invoices AS BIGINT) AS invoices, CAST(rev AS DOUBLE) AS revenue,
       {sql_rounded_pct('invoices', 'sum(invoices) OVER ()', 1)} AS share_pct
FROM g ORDER BY basket_size
"""


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, lines and mean daily revenue per weekday (Monday = 0), via one row per sales day."""
    days = sales.groupBy("invoice_date").agg(F.sum("line_total").alias("rev"), F.count(F.lit(1)).alias("lines"))
    g = (days.groupBy(F.weekday("invoice_date").alias("day_of_week"),
                      F.date_format("invoice_date", "EEEE").alias("day_name"))
         .agg(F.sum("lines").alias("lines"), F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("sales_days")))
    return (g.select("day_of_week", "day_name", "lines", dbl("rev").alias("revenue"), "sales_days",
                     rounded_ratio("rev", "sales_days", 2).alias("avg_daily_revenue"),
                     rounded_pct("rev", F.sum("rev").over(Window.partitionBy()), 1).alias("share_pct"))
            .transform(sorted_small, "day_of_week"))


WEEKDAY_REVENUE_SQL = f"""
WITH g AS (SELECT CAST(isodow(invoice_date) - 1 AS INTEGER) AS day_of_week, dayname(invoice_date) AS day_name,
                  count(*) AS lines, sum(line_total) AS rev, count(DISTINCT invoice_date) AS sales_days
           FROM fact_sales WHERE invoice_date IS NOT NULL GROUP BY 1, 2)
SELECT day_of_week, day_name, CAST(lines AS BIGINT) AS lines, CAST(rev AS DOUBLE) AS revenue,
       CAST(sales_days AS BIGINT) AS sales_days, {sql_rounded_ratio('rev', 'sales_days', 2)} AS avg_daily_revenue,
       {sql_rounded_pct('rev', 'sum(rev) OVER ()', 1)} AS share_pct
FROM g ORDER BY day_of_week
"""


def approx_monthly_active_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct buyers and orders per month, with exact revenue.

    Each task ships one small sketch per month instead of the distinct ids; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return (sales.groupBy(month_text().alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_approx"),
                 F.approx_count_distinct("invoice_id", rsd).cast("double").alias("orders_approx"),
                 dbl(F.sum("line_total")).alias("revenue"))
            .transform(sorted_small, "month"))


def run_executive_kpis(spark: SparkSession, star_dir: str) -> DataFrame:
    return executive_kpis(read_star(spark, star_dir).sales)


def run_month_over_month(spark: SparkSession, star_dir: str) -> DataFrame:
    return month_over_month(read_star(spark, star_dir).sales)


def run_revenue_anomalies(spark: SparkSession, star_dir: str) -> DataFrame:
    return revenue_anomalies(read_star(spark, star_dir).sales)


def run_order_velocity(spark: SparkSession, star_dir: str) -> DataFrame:
    return order_velocity(read_star(spark, star_dir).sales)


def run_discount_impact(spark: SparkSession, star_dir: str) -> DataFrame:
    return discount_impact(read_star(spark, star_dir).sales)


def run_monthly_kpis(spark: SparkSession, star_dir: str) -> DataFrame:
    return monthly_kpis(read_star(spark, star_dir).sales)


def run_invoice_summary(spark: SparkSession, star_dir: str) -> DataFrame:
    return invoice_summary(read_star(spark, star_dir).sales)


def run_basket_size_distribution(spark: SparkSession, star_dir: str) -> DataFrame:
    return basket_size_distribution(read_star(spark, star_dir).sales)


def run_weekday_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    return weekday_revenue(read_star(spark, star_dir).sales)


def run_approx_monthly_active_customers(spark: SparkSession, star_dir: str) -> DataFrame:
    return approx_monthly_active_customers(read_star(spark, star_dir).sales)
