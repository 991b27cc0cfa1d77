"""Revenue trend and budget reports.

All take the sales fact (and dimensions where needed) and return one lazy DataFrame. Monthly and
quarterly series are tiny once aggregated, so their un-partitioned windows run over at most a few
hundred rows; the heavy work is the partial (map-side) aggregation of the fact lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.measures import (
    dbl, month_text, round_half_away, rounded_pct, rounded_ratio, sorted_small, sql_rounded_pct,
    sql_rounded_ratio,
)
from ledgerstar.operators.aggregates import aggregate_with_distincts, combine_by_key
from ledgerstar.sources.tables import read_star


def monthly_revenue_yoy(sales: DataFrame, periods: int = 12) -> DataFrame:
    """Monthly revenue, cost, profit, orders and buyers, with growth against ``periods`` rows earlier.

    The lag counts rows, not calendar months: a month without sales shifts the comparison.
    gross_profit is Σ revenue − Σ cost (null costs skipped).
    """
    monthly = aggregate_with_distincts(
        sales.withColumn("y", F.year("invoice_date")).withColumn("month", F.month("invoice_date")), ["y", "month"],
        [F.sum("line_total").alias("rev"), F.sum("cost_total").alias("cost")],
        {"order_count": "invoice_id", "active_customers": "customer_id"})
    prev = F.lag("rev", periods).over(Window.orderBy("y", "month"))
    return (monthly.withColumn("prev", prev)
            .select(F.col("y").cast("string").alias("year"), "month",
                    dbl("rev").alias("revenue"), dbl("cost").alias("cost"),
                    dbl(F.col("rev") - F.col("cost")).alias("gross_profit"),
                    "order_count", "active_customers",
                    rounded_pct(F.col("rev") - F.col("cost"), "rev", 1).alias("margin_pct"),
                    dbl("prev").alias("prev_year_revenue"),
                    rounded_pct(F.col("rev") - F.col("prev"), "prev", 1).alias("yoy_growth_pct"))
            .transform(sorted_small, "y", "month"))


MONTHLY_REVENUE_YOY_SQL = f"""
WITH m AS (
  SELECT year(invoice_date) AS y, month(invoice_date) AS mo, sum(line_total) AS rev, sum(cost_total) AS cost,
         count(DISTINCT invoice_id) AS order_count, count(DISTINCT customer_id) AS active_customers
  FROM fact_sales GROUP BY 1, 2),
l AS (SELECT *, lag(rev, 12) OVER (ORDER BY y, mo) AS prev FROM m)
SELECT CAST(y AS VARCHAR) AS year, CAST(mo AS INTEGER) AS month, CAST(rev AS DOUBLE) AS revenue,
       CAST(cost AS DOUBLE) AS cost, CAST(rev - cost AS DOUBLE) AS gross_profit,
       CAST(order_count AS BIGINT) AS order_count, CAST(active_customers AS BIGINT) AS active_customers,
       {sql_rounded_pct('rev - cost', 'rev', 1)} AS margin_pct,
       CAST(prev AS DOUBLE) AS prev_year_revenue,
       {sql_rounded_pct('rev - prev', 'prev', 1)} AS yoy_growth_pct
FROM l ORDER BY y, mo
"""


def quarterly_revenue_ytd(sales: DataFrame) -> DataFrame:
    """Quarterly revenue, profit and buyers with a year-to-date running revenue restarting each year."""
    q = (sales
         .groupBy(F.year("invoice_date").alias("y"), F.quarter("invoice_date").alias("q"))
         .agg(F.sum("line_total").alias("rev"), F.sum("cost_total").alias("cost"),
              F.count_distinct("customer_id").alias("customers")))
    ytd = F.sum("rev").over(Window.partitionBy("y").orderBy("q"))
    return (q.select(F.col("y").cast("string").alias("year"),
                     F.concat(F.lit("Q"), F.col("q").cast("string")).alias("quarter"),
                     dbl("rev").alias("revenue"),
                     dbl(F.col("rev") - F.col("cost")).alias("gross_profit"),
                     "customers",
                     dbl(ytd).alias("ytd_revenue"),
                     rounded_pct(F.col("rev") - F.col("cost"), "rev", 1).alias("margin_pct"),
                     "y", "q")
            .transform(sorted_small, "y", "q").drop("y", "q"))


QUARTERLY_REVENUE_YTD_SQL = f"""
WITH q AS (
  SELECT year(invoice_date) AS y, quarter(invoice_date) AS q, sum(line_total) AS rev, sum(cost_total) AS cost,
         count(DISTINCT customer_id) AS customers
  FROM fact_sales GROUP BY 1, 2)
SELECT CAST(y AS VARCHAR) AS year, 'Q' || CAST(q AS VARCHAR) AS quarter, CAST(rev AS DOUBLE) AS revenue,
       CAST(rev - cost AS DOUBLE) AS gross_profit, CAST(customers AS BIGINT) AS customers,
       CAST(sum(rev) OVER (PARTITION BY y ORDER BY q) AS DOUBLE) AS ytd_revenue,
       {sql_rounded_pct('rev - cost', 'rev', 1)} AS margin_pct
FROM q ORDER BY y, q
"""


def category_moving_average(sales: DataFrame, products: DataFrame, window: int = 3) -> DataFrame:
    """Monthly revenue per product category and the mean of this and up to ``window − 1`` earlier rows.

    Lines with an unknown product are dropped. The window counts rows, so a month without sales
    is skipped rather than counted as zero.
    """
    monthly = (sales.join(products.select("product_id", "category"), "product_id")
               .groupBy(month_text().alias("month"), "category")
               .agg(F.sum("line_total").alias("rev")))
    w = Window.partitionBy("category").orderBy("month").rowsBetween(-(window - 1), 0)
    return (monthly.select("month", "category", dbl("rev").alias("revenue"),
                           rounded_ratio(F.sum("rev").over(w), F.count("rev").over(w), 2)
                           .alias("moving_avg_3m"))
            .transform(sorted_small, "category", "month"))


CATEGORY_MOVING_AVERAGE_SQL = f"""
WITH m AS (
  SELECT strftime(f.invoice_date, '%Y-%m') AS month, p.category, sum(f.line_total) AS rev
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2)
SELECT month, category, CAST(rev AS DOUBLE) AS revenue,
       {sql_rounded_ratio('sum(rev) OVER w', 'count(rev) OVER w', 2)} AS moving_avg_3m
FROM m
WINDOW w AS (PARTITION BY category ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY category, month
"""


def budget_variance(sales: DataFrame, budget: DataFrame) -> DataFrame:
    """Monthly actual revenue against the summed budget of all categories and regions.

    Budget rows are added as they are (revisions are additive). A month without budget shows 0
    and a null percentage; months with a budget but no sales are dropped.
    """
    actual = (sales.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
              .agg(F.sum("line_total").alias("actual")))
    planned = budget.groupBy("year", "month").agg(F.sum("budget_amount").alias("budget"))
    joined = actual.join(planned, ["year", "month"], "left")
    b = F.coalesce(F.col("budget"), F.lit(0).cast("decimal(28,2)"))
    return (joined.select("year", "month", dbl(b).alias("budget"), dbl("actual").alias("actual"),
                          dbl(F.col("actual") - b).alias("variance"),
                          rounded_pct(F.col("actual") - b, b, 1).alias("variance_pct"))
            .transform(sorted_small, "year", "month"))


BUDGET_VARIANCE_SQL = f"""
WITH a AS (SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
                  sum(line_total) AS actual FROM fact_sales GROUP BY 1, 2),
b AS (SELECT year, month, sum(budget_amount) AS budget FROM fact_budget GROUP BY 1, 2)
SELECT a.year, a.month, CAST(coalesce(b.budget, 0) AS DOUBLE) AS budget, CAST(a.actual AS DOUBLE) AS actual,
       CAST(a.actual - coalesce(b.budget, 0) AS DOUBLE) AS variance,
       {sql_rounded_pct('a.actual - coalesce(b.budget, 0)', 'coalesce(b.budget, 0)', 1)} AS variance_pct
FROM a LEFT JOIN b ON a.year = b.year AND a.month = b.month
ORDER BY a.year, a.month
"""


def category_monthly_yoy(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category against the same calendar month of the previous year.

    The comparison is by calendar (a join on year − 1), not by row position.
    """
    m = (sales.join(products.select("product_id", "category"), "product_id")
         .groupBy("category", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
         .agg(F.sum("line_total").alias("rev")))
    prev = m.select(F.col("category").alias("p_category"), (F.col("year") + 1).alias("p_year"),
                    F.col("month").alias("p_month"), F.col("rev").alias("prev"))
    cond = (m["category"].eqNullSafe(prev["p_category"]) & (m["year"] == prev["p_year"])
            & (m["month"] == prev["p_month"]))
    return (m.join(prev, cond, "left")
            .select("category", "year", "month", dbl("rev").alias("revenue"),
                    dbl("prev").alias("prev_year_revenue"),
                    rounded_pct(F.col("rev") - F.col("prev"), "prev", 1).alias("yoy_growth_pct"))
            .transform(sorted_small, "category", "year", "month"))


CATEGORY_MONTHLY_YOY_SQL = f"""
WITH m AS (
  SELECT p.category, CAST(year(f.invoice_date) AS INTEGER) AS year, CAST(month(f.invoice_date) AS INTEGER) AS month,
         sum(f.line_total) AS rev
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2, 3)
SELECT m.category, m.year, m.month, CAST(m.rev AS DOUBLE) AS revenue, CAST(p.rev AS DOUBLE) AS prev_year_revenue,
       {sql_rounded_pct('m.rev - p.rev', 'p.rev', 1)} AS yoy_growth_pct
FROM m LEFT JOIN m p ON m.category IS NOT DISTINCT FROM p.category AND p.year = m.year - 1 AND p.month = m.month
ORDER BY m.category, m.year, m.month
"""


def budget_variance_by_category_region(sales: DataFrame, budget: DataFrame, products: DataFrame,
                                       reps: DataFrame) -> DataFrame:
    """Actual against budget per (year, month, product category, rep region), at the budget's grain.

    Lines need both a known product and a known rep. Keys match exactly as stored, so a misspelt
    budget category stands alone. One row per key present on either side.
    """
    actual = (sales.join(products.select("product_id", "category"), "product_id")
              .join(reps.select("rep_id", "region"), "rep_id")
              .groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"),
                       "category", "region")
              .agg(F.sum("line_total").alias("actual")))
    planned = (budget.groupBy("year", "month", F.col("category").alias("b_category"),
                              F.col("region").alias("b_region"))
               .agg(F.sum("budget_amount").alias("budget"))
               .withColumnRenamed("year", "b_year").withColumnRenamed("month", "b_month"))
    cond = ((actual["year"] == planned["b_year"]) & (actual["month"] == planned["b_month"])
            & actual["category"].eqNullSafe(planned["b_category"]) & actual["region"].eqNullSafe(planned["b_region"]))
    zero = F.lit(0).cast("decimal(28,2)")
    a = F.coalesce(F.col("actual"), zero)
    b = F.coalesce(F.col("budget"), zero)
    return (actual.join(planned, cond, "full")
            .select(F.coalesce("year", "b_year").alias("year"), F.coalesce("month", "b_month").alias("month"),
                    F.when(F.col("b_year").isNull(), F.col("category")).otherwise(F.col("b_category")).alias("category"),
                    F.when(F.col("b_year").isNull(), F.col("region")).otherwise(F.col("b_region")).alias("region"),
                    dbl(b).alias("budget"), dbl(a).alias("actual"), dbl(a - b).alias("variance"),
                    rounded_pct(a - b, b, 1).alias("variance_pct"))
            .transform(sorted_small, "year", "month", "category", "region"))


BUDGET_VARIANCE_BY_CATEGORY_REGION_SQL = f"""
WITH a AS (
  SELECT CAST(year(f.invoice_date) AS INTEGER) AS year, CAST(month(f.invoice_date) AS INTEGER) AS month,
         p.category, r.region, sum(f.line_total) AS actual
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id JOIN dim_sales_rep r ON f.rep_id = r.rep_id
  GROUP BY 1, 2, 3, 4),
b AS (SELECT year, month, category, region, sum(budget_amount) AS budget FROM fact_budget GROUP BY 1, 2, 3, 4),
j AS (
  SELECT coalesce(a.year, b.year) AS year, coalesce(a.month, b.month) AS month,
         CASE WHEN b.year IS NULL THEN a.category ELSE b.category END AS category,
         CASE WHEN b.year IS NULL THEN a.region ELSE b.region END AS region,
         coalesce(b.budget, 0) AS bud, coalesce(a.actual, 0) AS act
  FROM a FULL OUTER JOIN b ON a.year = b.year AND a.month = b.month
       AND a.category IS NOT DISTINCT FROM b.category AND a.region IS NOT DISTINCT FROM b.region)
SELECT year, month, category, region, CAST(bud AS DOUBLE) AS budget, CAST(act AS DOUBLE) AS actual,
       CAST(act - bud AS DOUBLE) AS variance, {sql_rounded_pct('act - bud', 'bud', 1)} AS variance_pct
FROM j ORDER BY year, month, category, region
"""


def revenue_rollup_by_period(sales: DataFrame) -> DataFrame:
    """Revenue, orders and units per month with quarter, year and grand-total subtotals.

    Orders are exact distinct counts at every level. Invoices with lines in the same months, mostly a single one, are
    counted first, so that the subtotals are made from a few sets of months and not for each invoice.
    """
    period = ["year", "quarter", "month"]
    lines = sales.select(*(f("invoice_date").alias(c) for f, c in zip((F.year, F.quarter, F.month), period)), "invoice_id", "line_total", "quantity")
    sums = (lines.groupBy(*period).agg(F.sum("line_total").alias("rev"), F.sum("quantity").alias("units"))
            .rollup(*period).agg(F.grouping_id().alias("_level"), F.sum("rev").alias("rev"), F.sum("units").alias("units")))
    alike = (lines.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.sort_array(F.collect_set(F.struct(*period))).alias("_months"))
             .groupBy("_months").agg(F.count(F.lit(1)).alias("_invoices")))
    orders = (alike.select("_months", "_invoices", F.inline("_months")).rollup("_months", *period)
              .agg(F.grouping_id().alias("_level"), F.max("_invoices").alias("_invoices"))
              .where(F.col("_level") < 8)  # without the total over all sets
              .groupBy(*period, "_level").agg(F.sum("_invoices").alias("orders")))
    level = F.when(F.col("_level") == 0, "month").when(F.col("_level") == 1, "quarter").when(F.col("_level") == 3, "year").otherwise("total")
    return (combine_by_key([sums, orders], [*period, "_level"])
            .select(level.alias("level"), *period, dbl("rev").alias("revenue"), F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.col("units").cast("bigint").alias("units"))
            .transform(sorted_small, F.col("year").asc_nulls_last(), F.col("quarter").asc_nulls_last(),
                     F.col("month").asc_nulls_last()))


REVENUE_ROLLUP_BY_PERIOD_SQL = """
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
            ELSE 'total' END AS level,
       CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, CAST(month AS INTEGER) AS month,
       CAST(sum(line_total) AS DOUBLE) AS revenue, CAST(count(DISTINCT invoice_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units
FROM (SELECT year(invoice_date) AS year, quarter(invoice_date) AS quarter, month(invoice_date) AS month,
             invoice_id, line_total, quantity FROM fact_sales)
GROUP BY ROLLUP (year, quarter, month)
ORDER BY year NULLS LAST, quarter NULLS LAST, month NULLS LAST
"""


def revenue_forecast(sales: DataFrame, budget: DataFrame) -> DataFrame:
    """Forecast revenue for every budgeted month after the last month with sales.

    Model: a least-squares linear trend over the month index (``regr_slope`` / ``regr_intercept``)
    fitted on complete months, times a seasonal factor per calendar month (mean of actual / trend
    over the history; 1 where a calendar month has no history). A last month whose sales stop
    before its final day is incomplete and left out of the fit.

    All work after the first aggregation is at month grain (history plus budget months), so the
    whole-frame windows below run over a few dozen rows however large the fact table is.
    Output: year, month, forecast_revenue, budget, gap (forecast − budget), trend, seasonal_factor.
    """
    history = (sales.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"))
               .agg(F.sum("line_total").alias("rev"), F.max("invoice_date").alias("last_day")))
    planned = budget.groupBy("year", "month").agg(F.sum("budget_amount").alias("budget"))
    months = (history.join(planned, ["year", "month"], "full")
              .withColumn("idx", F.col("year") * 12 + F.col("month") - 1))
    whole = Window.partitionBy()
    last_idx = F.max(F.when(F.col("rev").isNotNull(), F.col("idx"))).over(whole)
    months = months.withColumn("last_idx", last_idx)
    complete = F.col("rev").isNotNull() & ((F.col("idx") < F.col("last_idx"))
                                           | (F.col("last_day") == F.last_day("last_day")))
    y = F.when(complete, dbl("rev"))
    x = F.when(complete, dbl("idx"))
    months = (months
              .withColumn("trend", F.regr_intercept(y, x).over(whole) + F.regr_slope(y, x).over(whole) * F.col("idx"))
              .withColumn("seasonal_factor", F.coalesce(
                  F.avg(F.when(complete, F.try_divide(dbl("rev"), F.col("trend")))).over(Window.partitionBy("month")),
                  F.lit(1.0))))
    forecast = F.col("trend") * F.col("seasonal_factor")
    return (months.where((F.col("idx") > F.col("last_idx")) & F.col("budget").isNotNull())
            .select("year", "month", round_half_away(forecast, 2).alias("forecast_revenue"),
                    dbl("budget").alias("budget"),
                    round_half_away(forecast - dbl("budget"), 2).alias("gap"),
                    round_half_away("trend", 2).alias("trend"),
                    round_half_away("seasonal_factor", 4).alias("seasonal_factor"))
            .transform(sorted_small, "year", "month"))


def revenue_waterfall(sales: DataFrame) -> DataFrame:
    """Each month's revenue change against the year before, by new products, lost products, volume and price.

    Every product's month also stands as the previous year of the month twelve later, so one
    aggregation by month and product brings both together. The volume effect values the change in
    units at last year's price; a product with no net units then has none. Months without lines in
    either year are left out.
    """
    own = (sales.groupBy(F.trunc("invoice_date", "month").alias("m"), "product_id")
           .agg(F.sum("line_total").alias("r"), F.sum("quantity").alias("q")))
    earlier = own.select(F.add_months("m", 12).alias("m"), "product_id", F.col("r").alias("r0"), F.col("q").alias("q0"))
    both = (own.unionByName(earlier, allowMissingColumns=True).groupBy("m", "product_id")
            .agg(*(F.max(c).alias(c) for c in ("r", "q", "r0", "q0"))))
    volume = F.when(F.col("r").isNotNull() & F.col("r0").isNotNull(),
                    F.coalesce(F.try_divide(dbl(F.col("q") - F.col("q0")) * dbl("r0"), dbl("q0")), F.lit(0.0)))
    total = lambda c: F.coalesce(dbl(F.sum(c)), F.lit(0.0))
    months = both.groupBy("m").agg(
        F.count("r").alias("now"), F.count("r0").alias("before"), total("r0").alias("prev_year_revenue"),
        total(F.when(F.col("r0").isNull(), F.col("r"))).alias("new_products"),
        total(F.when(F.col("r").isNull(), -F.col("r0"))).alias("lost_products"),
        total(volume).alias("volume_effect"), total(F.col("r") - F.col("r0")).alias("change"), total("r").alias("revenue"))
    return (months.where((F.col("now") > 0) & (F.col("before") > 0))
            .select(month_text("m").alias("month"), "prev_year_revenue", "new_products", "lost_products", "volume_effect",
                    (F.col("change") - F.col("volume_effect")).alias("price_effect"), "revenue")
            .transform(sorted_small, "month"))


REVENUE_WATERFALL_SQL = """
WITH p AS (SELECT date_trunc('month', invoice_date) AS m, product_id, sum(line_total)::DOUBLE AS r, sum(quantity)::DOUBLE AS q
           FROM fact_sales GROUP BY ALL),
pairs AS (SELECT coalesce(a.m, b.m + INTERVAL 1 YEAR) AS m, a.r, a.q, b.r AS r0, b.q AS q0
          FROM p a FULL JOIN p b ON a.product_id = b.product_id AND a.m = b.m + INTERVAL 1 YEAR),
effects AS (SELECT *, CASE WHEN r IS NULL OR r0 IS NULL OR q0 = 0 THEN 0 ELSE (q - q0) * r0 / q0 END AS volume FROM pairs)
SELECT strftime(m, '%Y-%m') AS month, sum(r0) AS prev_year_revenue, coalesce(sum(r) FILTER (r0 IS NULL), 0) AS new_products,
       coalesce(-sum(r0) FILTER (r IS NULL), 0) AS lost_products, sum(volume) AS volume_effect,
       coalesce(sum(r - r0), 0) - sum(volume) AS price_effect, sum(r) AS revenue
FROM effects GROUP BY m HAVING count(r) > 0 AND count(r0) > 0 ORDER BY m
"""


def run_revenue_waterfall(spark: SparkSession, star_dir: str) -> DataFrame:
    return revenue_waterfall(read_star(spark, star_dir).sales)


def run_monthly_revenue_yoy(spark: SparkSession, star_dir: str) -> DataFrame:
    return monthly_revenue_yoy(read_star(spark, star_dir).sales)


def run_quarterly_revenue_ytd(spark: SparkSession, star_dir: str) -> DataFrame:
    return quarterly_revenue_ytd(read_star(spark, star_dir).sales)


def run_category_moving_average(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return category_moving_average(star.sales, star.products)


def run_budget_variance(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return budget_variance(star.sales, star.budget)


def run_category_monthly_yoy(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return category_monthly_yoy(star.sales, star.products)


def run_budget_variance_by_category_region(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return budget_variance_by_category_region(star.sales, star.budget, star.products, star.reps)


def run_revenue_rollup_by_period(spark: SparkSession, star_dir: str) -> DataFrame:
    return revenue_rollup_by_period(read_star(spark, star_dir).sales)


def run_revenue_forecast(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return revenue_forecast(star.sales, star.budget)
