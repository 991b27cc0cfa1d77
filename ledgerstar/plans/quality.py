"""Data-quality checks on the star: declared constraints, orphans, repeated lines, pricing and booking lag.

Counting foreign-key violations never joins fact lines to a dimension. The fact's ids are first reduced to one
row per distinct id with its line count (partial aggregation, so a hot id costs one row per task);
those distinct ids are joined with the dimension's distinct keys, and the counts of the
unmatched ids are summed. Listing orphan lines joins the lines with the dimensions' keys, with the lines
of very common ids spread over the tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.measures import dbl, month_text, sorted_small
from ledgerstar.operators.hot_keys import left_join_spread
from ledgerstar.session import new_work_dir
from ledgerstar.sources.tables import Star, read_star
from ledgerstar.sources.versioned import write_version

# Allowed values of the checked customer columns.
COUNTRY_CODES = ("DE", "AT", "CH")
SEGMENTS = ("Enterprise", "Mittelstand", "Kleinunternehmen", "Privatkunde")

FACT_COLUMNS = ("invoice_id", "invoice_date", "date_key", "customer_id", "product_id", "rep_id", "quantity",
                "unit_price", "discount_pct", "line_total", "cost_total", "currency", "recorded_at")


def _distinct_keys(dim: DataFrame, key: str, fact_key: str) -> DataFrame:
    return dim.select(F.col(key).alias(fact_key)).where(F.col(fact_key).isNotNull()).distinct()


def _without_match(per_id: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """The rows of ``per_id``, lines grouped by ``key`` and maybe more, whose id has no exact match in the dimension.

    A left join, because Spark moves an anti join below the grouping, where all lines of a common id meet in one task.
    """
    known = _distinct_keys(dim, dim_key, key).withColumn("_known", F.lit(True))
    return per_id.join(known, key, "left").where(F.col("_known").isNull()).drop("_known")


def missing_keys(sales: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """(id, lines): every non-null fact id with no exact match in the dimension, with its line count."""
    per_key = sales.where(F.col(fact_key).isNotNull()).groupBy(fact_key).agg(F.count(F.lit(1)).alias("lines"))
    return _without_match(per_key, fact_key, dim, dim_key)


def with_dimension_matches(sales: DataFrame, star: Star) -> DataFrame:
    """The fact lines with boolean ``missing_customer``, ``missing_product`` and ``missing_rep``: true
    exactly when the id is non-null and has no exact match in its dimension."""
    out = sales
    for key, dim, flag in (("customer_id", star.customers, "missing_customer"),
                           ("product_id", star.products, "missing_product"),
                           ("rep_id", star.reps, "missing_rep")):
        known = _distinct_keys(dim, key, key).withColumn(flag, F.lit(False))
        out = left_join_spread(out, known, key, sales).withColumn(flag, F.coalesce(F.col(flag), F.col(key).isNotNull()))
    return out


def _rows(table: str, agg: DataFrame, rules: list[str]) -> DataFrame:
    """Unpivot one aggregate row (one column per rule) into (table_name, rule, violations) rows."""
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                        F.col(r).cast("bigint").alias("violations")) for r in rules]
    return agg.select(F.inline(F.array(*structs)))


def _pk_violations(key: str) -> F.Column:
    return F.count(F.lit(1)) - F.count_distinct(key)


def audit_constraints(star: Star, countries: tuple[str, ...] = COUNTRY_CODES,
                      segments: tuple[str, ...] = SEGMENTS) -> DataFrame:
    """Violations of the star's declared keys, required names, value lists and foreign keys.

    Twelve (table_name, rule, violations) rows; zero-violation rules are listed too. Nulls pass
    value lists and foreign keys, as in SQL.
    """
    c = star.customers.agg(
        _pk_violations("customer_id").alias("pk_customer_id"),
        F.count_if(F.col("customer_name").isNull()).alias("not_null_customer_name"),
        F.count_if(F.col("country_code").isNotNull() & ~F.col("country_code").isin(*countries)).alias("check_country_code"),
        F.count_if(F.col("segment").isNotNull() & ~F.col("segment").isin(*segments)).alias("check_segment"))
    p = star.products.agg(_pk_violations("product_id").alias("pk_product_id"),
                          F.count_if(F.col("product_name").isNull()).alias("not_null_product_name"))
    r = star.reps.agg(_pk_violations("rep_id").alias("pk_rep_id"))
    d = star.dates.agg(_pk_violations("date_key").alias("pk_date_key"))
    out = (_rows("dim_customer", c, ["pk_customer_id", "not_null_customer_name", "check_country_code", "check_segment"])
           .unionByName(_rows("dim_product", p, ["pk_product_id", "not_null_product_name"]))
           .unionByName(_rows("dim_sales_rep", r, ["pk_rep_id"]))
           .unionByName(_rows("dim_date", d, ["pk_date_key"])))
    for rule, key, dim in (("fk_customer_id", "customer_id", star.customers), ("fk_product_id", "product_id", star.products),
                           ("fk_rep_id", "rep_id", star.reps), ("fk_date_key", "date_key", star.dates)):
        lines = missing_keys(star.sales, key, dim, key).agg(F.coalesce(F.sum("lines"), F.lit(0)).alias(rule))
        out = out.unionByName(_rows("fact_sales", lines, [rule]))
    return out


AUDIT_CONSTRAINTS_SQL = """
WITH cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
             FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS d))
SELECT 'dim_customer' AS table_name, 'pk_customer_id' AS rule, CAST(count(*) - count(DISTINCT customer_id) AS BIGINT) AS violations FROM dim_customer
UNION ALL SELECT 'dim_customer', 'not_null_customer_name', CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'check_country_code', CAST(count(*) FILTER (WHERE country_code IS NOT NULL AND country_code NOT IN ('DE', 'AT', 'CH')) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'check_segment', CAST(count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('Enterprise', 'Mittelstand', 'Kleinunternehmen', 'Privatkunde')) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'dim_product', 'pk_product_id', CAST(count(*) - count(DISTINCT product_id) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_product', 'not_null_product_name', CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_sales_rep', 'pk_rep_id', CAST(count(*) - count(DISTINCT rep_id) AS BIGINT) FROM dim_sales_rep
UNION ALL SELECT 'dim_date', 'pk_date_key', CAST(count(*) - count(DISTINCT date_key) AS BIGINT) FROM cal
UNION ALL SELECT 'fact_sales', 'fk_customer_id', CAST(count(*) AS BIGINT) FROM fact_sales f
  WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id)
UNION ALL SELECT 'fact_sales', 'fk_product_id', CAST(count(*) AS BIGINT) FROM fact_sales f
  WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id)
UNION ALL SELECT 'fact_sales', 'fk_rep_id', CAST(count(*) AS BIGINT) FROM fact_sales f
  WHERE f.rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_rep r WHERE r.rep_id = f.rep_id)
UNION ALL SELECT 'fact_sales', 'fk_date_key', CAST(count(*) AS BIGINT) FROM fact_sales f
  WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cal WHERE cal.date_key = f.date_key)
"""


def orphan_sales_lines(star: Star) -> DataFrame:
    """Fact lines with at least one non-null customer, product or rep id missing from its dimension."""
    m = with_dimension_matches(star.sales, star)
    return (m.where(F.col("missing_customer") | F.col("missing_product") | F.col("missing_rep"))
            .select(*FACT_COLUMNS, "missing_customer", "missing_product", "missing_rep"))


ORPHAN_SALES_LINES_SQL = """
WITH m AS (
  SELECT f.*,
         f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = f.customer_id) AS missing_customer,
         f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id) AS missing_product,
         f.rep_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sales_rep r WHERE r.rep_id = f.rep_id) AS missing_rep
  FROM fact_sales f)
SELECT * FROM m WHERE missing_customer OR missing_product OR missing_rep
"""


def sales_quarantine_by_reason(star: Star) -> DataFrame:
    """Lines, distinct ids and revenue orphaned per month and missing dimension.

    A line counts for each dimension that lacks its id. Lines are summed per month and id first, so the join with
    the missing ids sees no lines, and an id that many lines share is one row a month.
    """
    parts = []
    for key, name, dim in (("customer_id", "dim_customer", star.customers), ("product_id", "dim_product", star.products),
                           ("rep_id", "dim_sales_rep", star.reps)):
        per_id = (star.sales.where(F.col(key).isNotNull()).groupBy(month_text().alias("month"), key)
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("rev")))
        parts.append(_without_match(per_id, key, dim, key).groupBy("month", F.lit(name).alias("missing_dimension"))
                     .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("missing_ids"), dbl(F.sum("rev")).alias("revenue")))
    return reduce(DataFrame.unionByName, parts).transform(sorted_small, "month", "missing_dimension")


SALES_QUARANTINE_BY_REASON_SQL = f"""
WITH o AS ({ORPHAN_SALES_LINES_SQL}),
l AS (SELECT 'dim_customer' AS missing_dimension, customer_id AS id, invoice_date, line_total FROM o WHERE missing_customer
      UNION ALL SELECT 'dim_product', product_id, invoice_date, line_total FROM o WHERE missing_product
      UNION ALL SELECT 'dim_sales_rep', rep_id, invoice_date, line_total FROM o WHERE missing_rep)
SELECT strftime(invoice_date, '%Y-%m') AS month, missing_dimension, count(*) AS lines, count(DISTINCT id) AS missing_ids,
       CAST(sum(line_total) AS DOUBLE) AS revenue
FROM l GROUP BY 1, 2 ORDER BY 1, 2
"""


def repeated_sales_lines(sales: DataFrame) -> DataFrame:
    """Groups of two or more fact rows equal in every column (null equals null), with their size.

    Only a report: the fact table keeps every row. The count is partially aggregated per task, so
    a group holding a large share of the table still costs one row per task in the shuffle.
    """
    return (sales.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


REPEATED_SALES_LINES_SQL = f"""
SELECT {', '.join(FACT_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies
FROM fact_sales GROUP BY ALL HAVING count(*) > 1
"""


def expected_line_total(price: str | F.Column = "unit_price", quantity: str | F.Column = "quantity",
                        discount: str | F.Column = "discount_pct") -> F.Column:
    """price × quantity × (100 − discount) / 100 in exact decimals, rounded half away from zero to cents.

    A null discount counts as 0. Multiplying by 0.01 instead of dividing keeps the arithmetic exact.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    d = F.coalesce(F.col(discount) if isinstance(discount, str) else discount, F.lit(0).cast("decimal(5,2)"))
    exact = p * q.cast("decimal(10,0)") * (F.lit(100).cast("decimal(3,0)") - d) * F.lit(0.01).cast("decimal(3,2)")
    return F.round(exact, 2).cast("decimal(18,2)")


def line_total_mismatches(sales: DataFrame) -> DataFrame:
    """Fact lines whose stored net amount differs from price × quantity less the discount."""
    return (sales.withColumn("expected_total", expected_line_total())
            .where(F.col("line_total") != F.col("expected_total"))
            .select("invoice_id", "product_id", "quantity", "unit_price", "discount_pct", "line_total", "recorded_at",
                    "expected_total",
                    (F.col("line_total") - F.col("expected_total")).cast("decimal(18,2)").alias("difference")))


LINE_TOTAL_MISMATCHES_SQL = """
WITH e AS (SELECT *, CAST(round(unit_price * quantity * (100 - coalesce(discount_pct, 0)) * 0.01, 2) AS DECIMAL(18,2)) AS expected_total
           FROM fact_sales)
SELECT invoice_id, product_id, quantity, unit_price, discount_pct, line_total, recorded_at, expected_total,
       CAST(line_total - expected_total AS DECIMAL(18,2)) AS difference
FROM e WHERE line_total <> expected_total
"""


def booking_delay_days(recorded_at: str = "recorded_at", invoice_date: str = "invoice_date") -> F.Column:
    """UTC calendar date of the booking minus the invoice date, independent of the session time zone."""
    return (F.floor(F.unix_seconds(F.col(recorded_at)) / 86400) - F.unix_date(F.col(invoice_date))).cast("int")


def late_booked_lines(sales: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per invoice month: all lines, lines booked more than ``threshold_days`` after the invoice date,
    their revenue, and the longest delay."""
    delay = booking_delay_days()
    late = delay > threshold_days
    g = (sales.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"))
         .agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
              F.sum(F.when(late, F.col("line_total"))).alias("late_rev"), F.max(delay).alias("max_delay_days")))
    return (g.select("month", "lines", "late_lines",
                     dbl(F.coalesce("late_rev", F.lit(0).cast("decimal(28,2)"))).alias("late_revenue"),
                     "max_delay_days")
            .transform(sorted_small, "month"))


LATE_BOOKED_LINES_SQL = """
WITH d AS (SELECT strftime(invoice_date, '%Y-%m') AS month, line_total,
                  CAST(CAST(timezone('UTC', recorded_at) AS DATE) - invoice_date AS INTEGER) AS delay FROM fact_sales)
SELECT month, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE delay > 7) AS BIGINT) AS late_lines,
       CAST(coalesce(sum(line_total) FILTER (WHERE delay > 7), 0) AS DOUBLE) AS late_revenue,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY month ORDER BY month
"""


def run_audit_constraints(spark: SparkSession, star_dir: str) -> DataFrame:
    return audit_constraints(read_star(spark, star_dir))


def quarantine_orphans(star: Star, quarantine_dir: str) -> DataFrame:
    """Store the orphan lines as a new version of ``quarantine_dir`` and return them as stored."""
    return star.sales.sparkSession.read.parquet(write_version(orphan_sales_lines(star), quarantine_dir))


def run_orphan_sales_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    return quarantine_orphans(read_star(spark, star_dir), new_work_dir(spark, "sales_quarantine"))


def run_sales_quarantine_by_reason(spark: SparkSession, star_dir: str) -> DataFrame:
    return sales_quarantine_by_reason(read_star(spark, star_dir))


def run_repeated_sales_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    return repeated_sales_lines(read_star(spark, star_dir).sales)


def run_line_total_mismatches(spark: SparkSession, star_dir: str) -> DataFrame:
    return line_total_mismatches(read_star(spark, star_dir).sales)


def run_late_booked_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    return late_booked_lines(read_star(spark, star_dir).sales)
