"""Regional reports: customer countries, cities and segments, and sales-rep rankings.

Customer attributes come from an inner join on customer_id. Where the measures allow it (revenue,
lines, one count per customer) lines are first reduced to one row per customer, so the join and
everything after it works on customers rather than lines and a hot account costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.measures import (
    dbl, month_text, profit_sum, ratio, round_half_away, rounded_pct, rounded_ratio, sorted_small, sql_round,
    sql_rounded_pct, sql_rounded_ratio,
)
from ledgerstar.operators.aggregates import aggregate_with_distincts, combine_by_key
from ledgerstar.operators.ranking import top_k_per_group
from ledgerstar.sources.tables import read_star

# Display names of the customer country codes; other codes have no name.
COUNTRY_NAMES = {"DE": "Deutschland", "AT": "Österreich", "CH": "Schweiz"}


def country_name(code: F.Column) -> F.Column:
    expr = None
    for k, v in COUNTRY_NAMES.items():
        expr = F.when(code == k, v) if expr is None else expr.when(code == k, v)
    return expr


def _per_customer(sales: DataFrame) -> DataFrame:
    return (sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.sum("line_total").alias("rev"), F.count(F.lit(1)).alias("lines")))


def country_market_share(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, profit, margin, buyers, orders, order value and revenue share per customer country."""
    # Sums and buyers from one row per customer. An invoice counts once per country even if it spans
    # customers: ids are joined first and shuffled once, as distinct (country, invoice) pairs.
    country = customers.select("customer_id", "country_code")
    known = sales.where(F.col("customer_id").isNotNull())
    per_customer = (known.groupBy("customer_id").agg(F.sum("line_total").alias("rev"), profit_sum().alias("gp"))
                    .join(country, "customer_id")
                    .groupBy("country_code").agg(F.sum("rev").alias("rev"), F.sum("gp").alias("gp"),
                                                 F.count(F.lit(1)).alias("customers")))
    orders = (known.select("customer_id", "invoice_id").join(country, "customer_id")
              .groupBy("country_code").agg(F.count_distinct("invoice_id").alias("orders")))
    g = combine_by_key([per_customer, orders], ["country_code"])
    total = F.sum("rev").over(Window.partitionBy())
    return (g.select("country_code", country_name(F.col("country_code")).alias("country_name"),
                     round_half_away(dbl("rev"), 2).alias("revenue"), round_half_away(dbl("gp"), 2).alias("gross_profit"),
                     rounded_pct("gp", "rev", 1).alias("margin_pct"), "customers", "orders",
                     rounded_ratio("rev", "orders", 2).alias("avg_order_value"),
                     rounded_pct("rev", total, 1).alias("market_share_pct"), F.col("rev").alias("_rev"))
            .transform(sorted_small, F.col("_rev").desc(), "country_code").drop("_rev"))


COUNTRY_MARKET_SHARE_SQL = f"""
WITH g AS (
  SELECT c.country_code, sum(f.line_total) AS rev, sum(f.line_total - f.cost_total) AS gp,
         count(DISTINCT f.customer_id) AS customers, count(DISTINCT f.invoice_id) AS orders
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1)
SELECT country_code,
       CASE country_code WHEN 'DE' THEN 'Deutschland' WHEN 'AT' THEN 'Österreich' WHEN 'CH' THEN 'Schweiz' END AS country_name,
       {sql_round('CAST(rev AS DOUBLE)', 2)} AS revenue, {sql_round('CAST(gp AS DOUBLE)', 2)} AS gross_profit,
       {sql_rounded_pct('gp', 'rev', 1)} AS margin_pct, CAST(customers AS BIGINT) AS customers,
       CAST(orders AS BIGINT) AS orders, {sql_rounded_ratio('rev', 'orders', 2)} AS avg_order_value,
       {sql_rounded_pct('rev', 'sum(rev) OVER ()', 1)} AS market_share_pct
FROM g ORDER BY g.rev DESC, country_code
"""


def country_monthly_trend(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue, buyers and revenue per buyer for each customer country.

    Lines are reduced to (customer, month) first; each such row is one distinct buyer of the month.
    """
    cm = (sales.where(F.col("customer_id").isNotNull())
          .groupBy("customer_id", month_text().alias("month")).agg(F.sum("line_total").alias("rev")))
    g = (cm.join(customers.select("customer_id", "country_code"), "customer_id")
         .groupBy("month", "country_code")
         .agg(F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("active_customers")))
    return (g.select("month", "country_code", dbl("rev").alias("revenue"), "active_customers",
                     ratio("rev", "active_customers").alias("revenue_per_customer"))
            .transform(sorted_small, "month", "country_code"))


COUNTRY_MONTHLY_TREND_SQL = """
SELECT strftime(f.invoice_date, '%Y-%m') AS month, c.country_code, CAST(sum(f.line_total) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS active_customers,
       CAST(sum(f.line_total) AS DOUBLE) / count(DISTINCT f.customer_id) AS revenue_per_customer
FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def top_cities_per_country(sales: DataFrame, customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` cities with the most revenue in each customer country, with their buyers.

    Cities compare as stored; ties are broken by city ascending with null last.
    """
    g = (_per_customer(sales).join(customers.select("customer_id", "country_code", "city"), "customer_id")
         .groupBy("country_code", "city").agg(F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("customers")))
    top = top_k_per_group(g, ["country_code"], [F.col("rev").desc(), F.col("city").asc_nulls_last()], n, "city_rank")
    return (top.select("country_code", "city", round_half_away(dbl("rev"), 2).alias("revenue"), "customers",
                       "city_rank")
            .transform(sorted_small, "country_code", "city_rank"))


TOP_CITIES_PER_COUNTRY_SQL = f"""
WITH g AS (
  SELECT c.country_code, c.city, sum(f.line_total) AS rev, count(DISTINCT f.customer_id) AS customers
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country_code ORDER BY rev DESC, city ASC NULLS LAST) AS INTEGER) AS city_rank FROM g)
SELECT country_code, city, {sql_round('CAST(rev AS DOUBLE)', 2)} AS revenue, CAST(customers AS BIGINT) AS customers, city_rank
FROM r WHERE city_rank <= 5 ORDER BY country_code, city_rank
"""


def segment_share_by_country(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, revenue and mean line value per (country, segment) and the segment's share of its country."""
    g = (_per_customer(sales).join(customers.select("customer_id", "country_code", "segment"), "customer_id")
         .groupBy("country_code", "segment")
         .agg(F.count(F.lit(1)).alias("customer_count"), F.sum("rev").alias("rev"), F.sum("lines").alias("lines")))
    country_total = F.sum("rev").over(Window.partitionBy("country_code"))
    return (g.select("country_code", "segment", "customer_count", dbl("rev").alias("revenue"),
                     rounded_ratio("rev", "lines", 2).alias("avg_line_value"),
                     rounded_pct("rev", country_total, 1).alias("segment_share_pct"),
                     F.col("rev").alias("_rev"))
            .transform(sorted_small, "country_code", F.col("_rev").desc(), "segment").drop("_rev"))


SEGMENT_SHARE_BY_COUNTRY_SQL = f"""
WITH g AS (
  SELECT c.country_code, c.segment, count(DISTINCT f.customer_id) AS customer_count, sum(f.line_total) AS rev,
         count(*) AS lines
  FROM fact_sales f JOIN dim_customer c ON f.customer_id = c.customer_id GROUP BY 1, 2)
SELECT country_code, segment, CAST(customer_count AS BIGINT) AS customer_count, CAST(rev AS DOUBLE) AS revenue,
       {sql_rounded_ratio('rev', 'lines', 2)} AS avg_line_value,
       {sql_rounded_pct('rev', 'sum(rev) OVER (PARTITION BY country_code)', 1)} AS segment_share_pct
FROM g ORDER BY country_code, g.rev DESC, segment
"""


def sales_rep_performance(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Revenue, profit, accounts, deals and deal size per (rep region, rep name), ranked within the region.

    Reps sharing a name in one region merge, as the grouping is by name.
    """
    # Sums from one row per rep; accounts and deals are distinct ids per (region, name), as reps
    # sharing a name in one region merge. The reps are joined first, so ids are shuffled once.
    names = reps.select("rep_id", "rep_name", "region")
    per_rep = (sales.groupBy("rep_id").agg(F.sum("line_total").alias("rev"), profit_sum().alias("gp"))
               .join(names, "rep_id")
               .groupBy("region", "rep_name").agg(F.sum("rev").alias("rev"), F.sum("gp").alias("gp")))
    parts = [per_rep]
    for alias, c in (("accounts", "customer_id"), ("deals", "invoice_id")):
        pairs = sales.where(F.col(c).isNotNull()).select("rep_id", c).join(names, "rep_id")
        parts.append(pairs.groupBy("region", "rep_name").agg(F.count_distinct(c).alias(alias)))
    g = (combine_by_key(parts, ["region", "rep_name"])
         .withColumn("accounts", F.coalesce("accounts", F.lit(0)))
         .withColumn("deals", F.coalesce("deals", F.lit(0))))
    rank = F.rank().over(Window.partitionBy("region").orderBy(F.col("rev").desc()))
    return (g.select("region", "rep_name", dbl("rev").alias("revenue"), dbl("gp").alias("gross_profit"),
                     "accounts", "deals", rounded_ratio("rev", "deals", 2).alias("avg_deal_size"),
                     rank.alias("rank_in_region"))
            .transform(sorted_small, "region", "rank_in_region", "rep_name"))


SALES_REP_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT r.region, r.rep_name, sum(f.line_total) AS rev, sum(f.line_total - f.cost_total) AS gp,
         count(DISTINCT f.customer_id) AS accounts, count(DISTINCT f.invoice_id) AS deals
  FROM fact_sales f JOIN dim_sales_rep r ON f.rep_id = r.rep_id GROUP BY 1, 2)
SELECT region, rep_name, CAST(rev AS DOUBLE) AS revenue, CAST(gp AS DOUBLE) AS gross_profit,
       CAST(accounts AS BIGINT) AS accounts, CAST(deals AS BIGINT) AS deals,
       {sql_rounded_ratio('rev', 'deals', 2)} AS avg_deal_size,
       CAST(rank() OVER (PARTITION BY region ORDER BY rev DESC) AS INTEGER) AS rank_in_region
FROM g ORDER BY region, rank_in_region, rep_name
"""


def rep_monthly_performance(sales: DataFrame, reps: DataFrame) -> DataFrame:
    """Monthly revenue, deals and accounts per rep, ranked within the rep's region each month."""
    g = aggregate_with_distincts(
        sales.join(reps.select("rep_id", "rep_name", "region"), "rep_id").withColumn("month", month_text()),
        ["rep_id", "month", "rep_name", "region"], [F.sum("line_total").alias("rev")],
        {"deals": "invoice_id", "accounts": "customer_id"})
    rank = F.rank().over(Window.partitionBy("region", "month").orderBy(F.col("rev").desc()))
    return (g.select("rep_id", "month", "rep_name", "region", dbl("rev").alias("revenue"), "deals", "accounts",
                     rank.alias("rank_in_region"))
            .transform(sorted_small, "month", "region", "rank_in_region", "rep_id"))


REP_MONTHLY_PERFORMANCE_SQL = """
WITH g AS (
  SELECT f.rep_id, strftime(f.invoice_date, '%Y-%m') AS month, any_value(r.rep_name) AS rep_name,
         any_value(r.region) AS region, sum(f.line_total) AS rev, count(DISTINCT f.invoice_id) AS deals,
         count(DISTINCT f.customer_id) AS accounts
  FROM fact_sales f JOIN dim_sales_rep r ON f.rep_id = r.rep_id GROUP BY 1, 2)
SELECT rep_id, month, rep_name, region, CAST(rev AS DOUBLE) AS revenue, CAST(deals AS BIGINT) AS deals,
       CAST(accounts AS BIGINT) AS accounts,
       CAST(rank() OVER (PARTITION BY region, month ORDER BY rev DESC) AS INTEGER) AS rank_in_region
FROM g ORDER BY month, region, rank_in_region, rep_id
"""


def run_country_market_share(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return country_market_share(star.sales, star.customers)


def run_country_monthly_trend(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return country_monthly_trend(star.sales, star.customers)


def run_top_cities_per_country(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return top_cities_per_country(star.sales, star.customers)


def run_segment_share_by_country(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return segment_share_by_country(star.sales, star.customers)


def run_sales_rep_performance(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return sales_rep_performance(star.sales, star.reps)


def run_rep_monthly_performance(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return rep_monthly_performance(star.sales, star.reps)
