"""Customer reports: cohorts, lifetime value, RFM scoring, churn and the customer 360 view.

Skew: one account can hold a large share of all lines. Every report here first reduces the lines to
one row per customer (or per customer and month) with partial aggregation, so a hot customer costs
one pre-aggregated row per task, and windows partitioned by customer run over at most one row per
month of history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.measures import (
    churn_band, churn_band_order, dbl, profit_sum, ratio, round_half_away, rounded_pct, rounded_ratio,
    sorted_small, sql_round, sql_rounded_pct, sql_rounded_ratio,
)
from ledgerstar.operators.aggregates import aggregate_with_distincts
from ledgerstar.operators.ranking import with_ntile
from ledgerstar.sources.tables import read_star

AS_OF = "2025-06-30"


def _as_of(value: str | dt.date) -> F.Column:
    return F.to_date(F.lit(str(value)))


def customer_months(sales: DataFrame, orders: bool = False) -> DataFrame:
    """One row per (customer_id, first day of month) with revenue and units; null customers ignored.

    ``orders`` (exact distinct invoices) is added when asked for. ``first_month`` is the month of
    the customer's earliest purchase, via a window over the customer's monthly rows only.
    """
    aggs = [F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units")]
    if orders:
        aggs.append(F.count_distinct("invoice_id").alias("orders"))
    monthly = (sales.where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", F.trunc("invoice_date", "month").alias("month_start"))
               .agg(*aggs))
    return monthly.withColumn("first_month", F.min("month_start").over(Window.partitionBy("customer_id")))


def customer_totals(sales: DataFrame, as_of: str | dt.date | None = None, orders: bool = True,
                    products: bool = False) -> DataFrame:
    """One row per non-null customer_id with revenue, profit, line count, first and last day.

    Exact distinct counts of invoices (``orders``) and products (``products``) are added only when
    asked for: each one makes Spark expand the lines once more before the shuffle.
    """
    aggs = [F.sum("line_total").alias("revenue"), profit_sum().alias("profit"), F.count(F.lit(1)).alias("lines"),
            F.min("invoice_date").alias("first_day"), F.max("invoice_date").alias("last_day")]
    distinct = {}
    if orders:
        distinct["orders"] = "invoice_id"
    if products:
        distinct["products"] = "product_id"
    out = aggregate_with_distincts(sales.where(F.col("customer_id").isNotNull()), ["customer_id"], aggs, distinct)
    if as_of is not None:
        out = out.withColumn("idle_days", F.datediff(_as_of(as_of), F.col("last_day")))
    return out


# --------------------------------------------------------------------------- cohorts

def cohort_retention(sales: DataFrame, max_offset: int = 11) -> DataFrame:
    """Share of each first-purchase monthly cohort that buys in each of the next ``max_offset`` months.

    month_n is a calendar-month difference (31 January to 1 February is 1). Cohort size is the
    number of the cohort's customers active at month 0, which is all of them.
    """
    cm = customer_months(sales)
    cells = (cm.withColumn("month_n", F.months_between("month_start", "first_month").cast("int"))
             .where(F.col("month_n").between(0, max_offset))
             .groupBy("first_month", "month_n").agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_n") == 0, F.col("active_customers"))).over(Window.partitionBy("first_month"))
    return (cells.withColumn("cohort_size", size)
            .select(F.date_format("first_month", "yyyy-MM").alias("cohort_month"), "cohort_size", "month_n",
                    "active_customers",
                    rounded_pct("active_customers", "cohort_size", 1).alias("retention_pct"))
            .transform(sorted_small, "cohort_month", "month_n"))


_COHORT_CTE = """
cm AS (SELECT customer_id, date_trunc('month', invoice_date) AS m, sum(line_total) AS rev
       FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT customer_id, m, rev, min(m) OVER (PARTITION BY customer_id) AS cohort FROM cm),
n AS (SELECT *, CAST((year(m) * 12 + month(m)) - (year(cohort) * 12 + month(cohort)) AS INTEGER) AS month_n FROM c),
sz AS (SELECT cohort, count(*) AS cohort_size FROM n WHERE month_n = 0 GROUP BY 1)
"""

COHORT_RETENTION_SQL = f"""
WITH {_COHORT_CTE}
SELECT strftime(n.cohort, '%Y-%m') AS cohort_month, CAST(sz.cohort_size AS BIGINT) AS cohort_size, n.month_n,
       CAST(count(*) AS BIGINT) AS active_customers,
       {sql_rounded_pct('count(*)', 'sz.cohort_size', 1)} AS retention_pct
FROM n JOIN sz ON n.cohort = sz.cohort
WHERE n.month_n BETWEEN 0 AND 11
GROUP BY n.cohort, sz.cohort_size, n.month_n
ORDER BY 1, 3
"""


def cohort_revenue(sales: DataFrame, max_offset: int = 11) -> DataFrame:
    """Revenue of each first-purchase cohort in each of the next ``max_offset`` months, total and per customer."""
    cm = customer_months(sales).withColumn("month_n", F.months_between("month_start", "first_month").cast("int"))
    cells = (cm.where(F.col("month_n").between(0, max_offset))
             .groupBy("first_month", "month_n")
             .agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("buyers")))
    size = F.max(F.when(F.col("month_n") == 0, F.col("buyers"))).over(Window.partitionBy("first_month"))
    return (cells.withColumn("cohort_size", size)
            .select(F.date_format("first_month", "yyyy-MM").alias("cohort_month"), "month_n", "cohort_size",
                    dbl("rev").alias("revenue"),
                    rounded_ratio("rev", "cohort_size", 2).alias("revenue_per_customer"))
            .transform(sorted_small, "cohort_month", "month_n"))


COHORT_REVENUE_SQL = f"""
WITH {_COHORT_CTE}
SELECT strftime(n.cohort, '%Y-%m') AS cohort_month, n.month_n, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(sum(n.rev) AS DOUBLE) AS revenue,
       {sql_rounded_ratio('sum(n.rev)', 'sz.cohort_size', 2)} AS revenue_per_customer
FROM n JOIN sz ON n.cohort = sz.cohort
WHERE n.month_n BETWEEN 0 AND 11
GROUP BY n.cohort, sz.cohort_size, n.month_n
ORDER BY 1, 2
"""


def new_vs_returning_monthly(sales: DataFrame) -> DataFrame:
    """Per month, buyers and revenue split between first-month customers and returning ones."""
    cm = customer_months(sales)
    is_new = F.col("month_start") == F.col("first_month")
    zero = F.lit(0).cast("decimal(28,2)")
    return (cm.groupBy("month_start")
            .agg(F.count(F.when(is_new, 1)).alias("new_customers"),
                 F.count(F.when(~is_new, 1)).alias("returning_customers"),
                 F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), zero).alias("new_rev"),
                 F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), zero).alias("ret_rev"))
            .select(F.date_format("month_start", "yyyy-MM").alias("month"), "new_customers", "returning_customers",
                    dbl("new_rev").alias("new_revenue"), dbl("ret_rev").alias("returning_revenue"))
            .transform(sorted_small, "month"))


NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH {_COHORT_CTE}
SELECT strftime(m, '%Y-%m') AS month,
       CAST(count(*) FILTER (WHERE m = cohort) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE m > cohort) AS BIGINT) AS returning_customers,
       CAST(coalesce(sum(rev) FILTER (WHERE m = cohort), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE m > cohort), 0) AS DOUBLE) AS returning_revenue
FROM n GROUP BY m ORDER BY 1
"""


def customer_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, orders and units per customer and month, flagging the customer's first month."""
    return (customer_months(sales, orders=True)
            .select("customer_id", F.date_format("month_start", "yyyy-MM").alias("month"),
                    dbl("revenue").alias("revenue"), "orders", F.col("units").cast("bigint").alias("units"),
                    (F.col("month_start") == F.col("first_month")).alias("first_month")))


CUSTOMER_MONTHLY_REVENUE_SQL = """
WITH cm AS (SELECT customer_id, date_trunc('month', invoice_date) AS m, sum(line_total) AS rev,
                   count(DISTINCT invoice_id) AS orders, sum(quantity) AS units
            FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, strftime(m, '%Y-%m') AS month, CAST(rev AS DOUBLE) AS revenue, CAST(orders AS BIGINT) AS orders,
       CAST(units AS BIGINT) AS units, m = min(m) OVER (PARTITION BY customer_id) AS first_month
FROM cm
"""


# --------------------------------------------------------------------------- lifetime value

def clv_by_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Unweighted means per customer segment of each buying customer's revenue, orders, mean line value,
    profit and lifespan in days.

    ``avg_order_value`` is a mean of per-customer mean *line* values, not revenue per order.
    Sales are reduced per customer before the join with the customer table.
    """
    per = customer_totals(sales).join(customers.select("customer_id", "segment"), "customer_id")
    return (per.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("revenue").alias("rev"),
                 F.sum("orders").alias("ord"), F.avg(ratio("revenue", "lines")).alias("mean_line"),
                 F.sum("profit").alias("prof"), F.count("profit").alias("n_prof"),
                 F.sum(F.datediff("last_day", "first_day")).alias("days"))
            .select("segment", "customer_count",
                    rounded_ratio("rev", "customer_count", 2).alias("avg_clv"),
                    rounded_ratio("ord", "customer_count", 1).alias("avg_orders"),
                    round_half_away("mean_line", 2).alias("avg_order_value"),
                    rounded_ratio("prof", "n_prof", 2).alias("avg_profit_per_customer"),
                    rounded_ratio("days", "customer_count", 0).alias("avg_lifespan_days"))
            .transform(sorted_small, F.col("avg_clv").desc_nulls_last(), "segment"))


CLV_BY_SEGMENT_SQL = f"""
WITH per AS (
  SELECT f.customer_id, count(DISTINCT f.invoice_id) AS orders, sum(f.line_total) AS revenue,
         sum(f.line_total - f.cost_total) AS profit, count(*) AS lines,
         date_diff('day', min(f.invoice_date), max(f.invoice_date)) AS days
  FROM fact_sales f WHERE f.customer_id IS NOT NULL GROUP BY 1),
j AS (SELECT per.*, c.segment FROM per JOIN dim_customer c ON per.customer_id = c.customer_id)
SELECT segment, CAST(count(*) AS BIGINT) AS customer_count,
       {sql_rounded_ratio('sum(revenue)', 'count(*)', 2)} AS avg_clv,
       {sql_rounded_ratio('sum(orders)', 'count(*)', 1)} AS avg_orders,
       {sql_round('avg(CAST(revenue AS DOUBLE) / lines)', 2)} AS avg_order_value,
       {sql_rounded_ratio('sum(profit)', 'count(profit)', 2)} AS avg_profit_per_customer,
       {sql_rounded_ratio('sum(days)', 'count(*)', 0)} AS avg_lifespan_days
FROM j GROUP BY segment ORDER BY avg_clv DESC NULLS LAST, segment
"""


# --------------------------------------------------------------------------- RFM

RFM_OTHER = "Needs Attention"


def rfm_segment_label(r: F.Column, f: F.Column, m: F.Column) -> F.Column:
    """First-match RFM label from the three quintile scores."""
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 3) & (f >= 3), "Loyal Customers")
            .when((r >= 4) & (f <= 2), "New Customers")
            .when((r <= 2) & (f >= 3), "At Risk")
            .when((r <= 2) & (f <= 2), "Lost")
            .otherwise(RFM_OTHER))


def rfm_scores(sales: DataFrame, customers: DataFrame, as_of: str | dt.date = AS_OF,
               ranges: int | None = None) -> DataFrame:
    """Recency, frequency and monetary quintiles for every buying customer known to the customer table.

    Quintiles are exact NTILE(5) values with ties ordered by customer_id: recency descending (most
    recent gets 5), frequency and monetary ascending. They are computed over range partitions
    (``ledgerstar.operators.ranking``), never in a single task.
    """
    # Only the keys and the three metrics travel through the ranking passes; the semi-join keeps
    # customers known to the customer table without carrying their (possibly long) names along.
    per = (customer_totals(sales, as_of)
           .join(customers.select("customer_id"), "customer_id", "left_semi")
           .select("customer_id", F.col("idle_days").alias("recency_days"),
                   F.col("orders").alias("frequency"), F.col("revenue").alias("monetary_dec")))
    cid = F.col("customer_id")
    scored = with_ntile(per, [F.col("recency_days").desc(), cid.asc()], 5, "r_score", ranges)
    scored = with_ntile(scored, [F.col("frequency").asc(), cid.asc()], 5, "f_score", ranges)
    scored = with_ntile(scored, [F.col("monetary_dec").asc(), cid.asc()], 5, "m_score", ranges)
    return scored.withColumn("rfm_segment", rfm_segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_scores_all(sales: DataFrame, customers: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """RFM scores and segment for every buying customer, for campaign export."""
    return rfm_scores(sales, customers, as_of).select(
        "customer_id", "recency_days", "frequency", dbl("monetary_dec").alias("monetary"),
        "r_score", "f_score", "m_score", "rfm_segment")


def rfm_segments(sales: DataFrame, customers: DataFrame, as_of: str | dt.date = AS_OF, limit: int = 50) -> DataFrame:
    """The ``limit`` customers with the highest revenue, with their RFM score and label.

    Every customer is scored before the limit is applied.
    """
    top = (rfm_scores(sales, customers, as_of)
           .orderBy(F.col("monetary_dec").desc(), F.col("customer_id").asc())
           .limit(limit))
    return (top.join(customers.select("customer_id", "customer_name", "segment"), "customer_id")
            .transform(sorted_small, F.col("monetary_dec").desc(), F.col("customer_id").asc())
            .select("customer_id", "customer_name", "segment", "recency_days", "frequency",
                    dbl("monetary_dec").alias("monetary"),
                    F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")).alias("rfm_score"),
                    "rfm_segment"))


def rfm_segment_summary(sales: DataFrame, customers: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Customers, revenue, mean recency and frequency and revenue share per RFM segment."""
    seg = (rfm_scores(sales, customers, as_of)
           .groupBy("rfm_segment")
           .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary_dec").alias("rev"),
                F.sum("recency_days").alias("rec"), F.sum("frequency").alias("freq")))
    total = F.sum("rev").over(Window.partitionBy())
    return (seg.select("rfm_segment", "customers", round_half_away(dbl("rev"), 2).alias("revenue"),
                       rounded_ratio("rec", "customers", 1).alias("avg_recency_days"),
                       rounded_ratio("freq", "customers", 1).alias("avg_frequency"),
                       rounded_pct("rev", total, 1).alias("revenue_share_pct"))
            .transform(sorted_small, F.col("revenue").desc(), "rfm_segment"))


# --------------------------------------------------------------------------- churn

def churn_bands(sales: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Customers and lifetime revenue per band of days since the last purchase (negative idle is Active)."""
    per = customer_totals(sales, as_of, orders=False).withColumn("status", churn_band("idle_days"))
    return (per.groupBy("status")
            .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("revenue").alias("rev"))
            .select("status", "customer_count",
                    rounded_ratio("rev", "customer_count", 2).alias("avg_revenue"),
                    round_half_away(dbl("rev"), 2).alias("total_revenue_at_risk"))
            .transform(sorted_small, churn_band_order("status")))


_CHURN_CASE = """CASE WHEN idle <= 30 THEN 'Active (0-30 days)' WHEN idle <= 90 THEN 'Warm (31-90 days)'
                 WHEN idle <= 180 THEN 'Cooling (91-180 days)' WHEN idle <= 365 THEN 'At Risk (181-365 days)'
                 ELSE 'Churned (365+ days)' END"""

CHURN_BANDS_SQL = f"""
WITH per AS (SELECT customer_id, date_diff('day', max(invoice_date), DATE '2025-06-30') AS idle,
                    sum(line_total) AS total
             FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT {_CHURN_CASE} AS status, idle, total FROM per)
SELECT status, CAST(count(*) AS BIGINT) AS customer_count,
       {sql_rounded_ratio('sum(total)', 'count(*)', 2)} AS avg_revenue,
       {sql_round('CAST(sum(total) AS DOUBLE)', 2)} AS total_revenue_at_risk
FROM b GROUP BY status ORDER BY min(idle)
"""


def churn_bands_by_country(sales: DataFrame, customers: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Customers and lifetime revenue per (customer country, idle band), for known customers only."""
    per = (customer_totals(sales, as_of, orders=False).join(customers.select("customer_id", "country_code"), "customer_id")
           .withColumn("status", churn_band("idle_days")))
    return (per.groupBy("country_code", "status")
            .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("revenue").alias("rev"))
            .select("country_code", "status", "customer_count", round_half_away(dbl("rev"), 2).alias("total_revenue"))
            .transform(sorted_small, "country_code", churn_band_order("status")))


CHURN_BANDS_BY_COUNTRY_SQL = f"""
WITH per AS (SELECT customer_id, date_diff('day', max(invoice_date), DATE '2025-06-30') AS idle,
                    sum(line_total) AS total
             FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1),
b AS (SELECT c.country_code, {_CHURN_CASE} AS status, total FROM per JOIN dim_customer c ON per.customer_id = c.customer_id)
SELECT country_code, status, CAST(count(*) AS BIGINT) AS customer_count,
       {sql_round('CAST(sum(total) AS DOUBLE)', 2)} AS total_revenue
FROM b GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- 360 view

def customer_360(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer-table row, non-buyers included (counts 0, other measures null)."""
    per = customer_totals(sales, products=True)
    return (customers.join(per, "customer_id", "left")
            .select("customer_id", "customer_name", "company_name", "city", "country_code", "segment",
                    "registration_date",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    dbl("revenue").alias("total_revenue"), dbl("profit").alias("total_profit"),
                    rounded_ratio("revenue", "lines", 2).alias("avg_line_value"),
                    F.col("first_day").alias("first_order_date"), F.col("last_day").alias("last_order_date"),
                    F.datediff("last_day", "first_day").alias("customer_tenure_days"),
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("distinct_products")))


CUSTOMER_360_SQL = f"""
WITH per AS (
  SELECT customer_id, count(DISTINCT invoice_id) AS orders, sum(line_total) AS revenue,
         sum(line_total - cost_total) AS profit, count(*) AS lines, min(invoice_date) AS first_day,
         max(invoice_date) AS last_day, count(DISTINCT product_id) AS products
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, c.customer_name, c.company_name, c.city, c.country_code, c.segment, c.registration_date,
       CAST(coalesce(per.orders, 0) AS BIGINT) AS total_orders, CAST(per.revenue AS DOUBLE) AS total_revenue,
       CAST(per.profit AS DOUBLE) AS total_profit,
       {sql_rounded_ratio('per.revenue', 'per.lines', 2)} AS avg_line_value,
       per.first_day AS first_order_date, per.last_day AS last_order_date,
       CAST(date_diff('day', per.first_day, per.last_day) AS INTEGER) AS customer_tenure_days,
       CAST(coalesce(per.products, 0) AS BIGINT) AS distinct_products
FROM dim_customer c LEFT JOIN per ON c.customer_id = per.customer_id
"""


# --------------------------------------------------------------------------- runners

def run_cohort_retention(spark: SparkSession, star_dir: str) -> DataFrame:
    return cohort_retention(read_star(spark, star_dir).sales)


def run_cohort_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    return cohort_revenue(read_star(spark, star_dir).sales)


def run_new_vs_returning_monthly(spark: SparkSession, star_dir: str) -> DataFrame:
    return new_vs_returning_monthly(read_star(spark, star_dir).sales)


def run_customer_monthly_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    return customer_monthly_revenue(read_star(spark, star_dir).sales)


def run_clv_by_segment(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return clv_by_segment(star.sales, star.customers)


def run_rfm_segments(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return rfm_segments(star.sales, star.customers)


def run_rfm_scores_all(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return rfm_scores_all(star.sales, star.customers)


def run_rfm_segment_summary(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return rfm_segment_summary(star.sales, star.customers)


def run_churn_bands(spark: SparkSession, star_dir: str) -> DataFrame:
    return churn_bands(read_star(spark, star_dir).sales)


def run_churn_bands_by_country(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return churn_bands_by_country(star.sales, star.customers)


def run_customer_360(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return customer_360(star.sales, star.customers)
