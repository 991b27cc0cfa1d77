"""How customers keep buying: active customers of any day, the next order due, and how long customers last.

All reports here start from the distinct days on which a customer bought. A customer has at most one row per
day of the calendar, however many lines an account holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.measures import dbl, sorted_small
from ledgerstar.plans.customers import AS_OF
from ledgerstar.sources.tables import read_star


def customer_days(sales: DataFrame, condition: str = "true") -> DataFrame:
    """Distinct (customer_id, day) of the lines that meet ``condition``; lines without a customer are ignored."""
    return (sales.where(f"customer_id is not null and invoice_date is not null and ({condition})")
            .select("customer_id", F.col("invoice_date").alias("day")).distinct())


def _in_order(value: Column) -> Column:
    """A value that looks at a customer's neighbouring days, such as a lag."""
    return value.over(Window.partitionBy("customer_id").orderBy("day"))


def rolling_active_customers(sales: DataFrame, days: int = 30) -> DataFrame:
    """For every calendar day from the first sale to the last: customers with a line in the last ``days`` days
    (that day included), and how many joined and lapsed on it.

    Purchases less than ``days`` + 1 days apart keep a customer active without a break. Only the first and the day
    after the last of each such span are counted, and a running sum over the calendar gives the active customers.
    """
    bought = customer_days(sales)
    after = F.date_add("day", days)
    joins = F.coalesce(F.datediff("day", _in_order(F.lag("day"))) > days, F.lit(True))
    lapses = F.coalesce(_in_order(F.lead("day")) > after, F.lit(True))
    changes = (bought.select("day", joins.alias("_joins"), lapses.alias("_lapses"))
               .select(F.inline(F.array_compact(F.array(
                   F.when(F.col("_joins"), F.struct("day", F.lit(1).alias("joined"), F.lit(0).alias("lapsed"))),
                   F.when(F.col("_lapses"), F.struct(after.alias("day"), F.lit(0).alias("joined"), F.lit(1).alias("lapsed")))))))
               .groupBy("day").agg(F.sum("joined").alias("joined"), F.sum("lapsed").alias("lapsed")))
    span = sales.where("customer_id is not null").agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    counts = calendar.join(changes, "day", "left").na.fill(0, ["joined", "lapsed"])
    active = F.sum(F.col("joined") - F.col("lapsed")).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return (counts.select("day", active.alias("active_customers"), F.col("joined").cast("bigint").alias("joined"),
                          F.col("lapsed").cast("bigint").alias("lapsed"))
            .transform(sorted_small, "day"))


ROLLING_ACTIVE_CUSTOMERS_SQL = """
WITH s AS (SELECT DISTINCT customer_id, invoice_date AS day FROM fact_sales WHERE customer_id IS NOT NULL),
c AS (SELECT unnest(generate_series((SELECT min(day) FROM s), (SELECT max(day) FROM s), INTERVAL 1 DAY))::DATE AS day),
a AS (SELECT DISTINCT c.day, s.customer_id FROM c JOIN s ON s.day BETWEEN c.day - 29 AND c.day)
SELECT c.day, CAST(count(t.customer_id) AS BIGINT) AS active_customers,
       CAST(count(*) FILTER (WHERE t.customer_id IS NOT NULL AND y.customer_id IS NULL) AS BIGINT) AS joined,
       CAST((SELECT count(*) FROM a p WHERE p.day = c.day - 1
             AND NOT EXISTS (SELECT 1 FROM a q WHERE q.day = c.day AND q.customer_id = p.customer_id)) AS BIGINT) AS lapsed
FROM c LEFT JOIN a t ON t.day = c.day LEFT JOIN a y ON y.day = c.day - 1 AND y.customer_id = t.customer_id
GROUP BY c.day ORDER BY c.day
"""


def _date(value: str | dt.date) -> Column:
    return F.to_date(F.lit(str(value)))


def next_order_due(sales: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """When each customer's next order is due by the median gap between their order days, and how late it is.

    Order days are those with a line of positive quantity, also after ``as_of``. A half day is rounded up.
    Customers with a single order day have no gap and no due date.
    """
    gap = F.datediff("day", _in_order(F.lag("day")))
    per = (customer_days(sales, "quantity > 0").withColumn("_gap", gap).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("order_days"), F.max("day").alias("last_order_date"), F.median("_gap").alias("median_gap_days")))
    due = F.date_add("last_order_date", F.floor(F.col("median_gap_days") + 0.5).cast("int"))
    return per.withColumn("next_order_date", due).withColumn("days_overdue", F.datediff(_date(as_of), F.col("next_order_date")))


NEXT_ORDER_DUE_SQL = """
WITH d AS (SELECT customer_id, list_sort(list(DISTINCT invoice_date)) AS days
           FROM fact_sales WHERE customer_id IS NOT NULL AND quantity > 0 GROUP BY 1),
g AS (SELECT customer_id, days, list_sort([days[i + 1] - days[i] FOR i IN range(1, len(days))]) AS gaps FROM d),
m AS (SELECT customer_id, len(days) AS order_days, days[-1] AS last_order_date,
             CASE WHEN len(gaps) > 0 THEN (gaps[(len(gaps) + 1) // 2] + gaps[len(gaps) // 2 + 1]) / 2.0 END AS med FROM g)
SELECT customer_id, CAST(order_days AS BIGINT) AS order_days, last_order_date, CAST(med AS DOUBLE) AS median_gap_days,
       last_order_date + CAST(floor(med + 0.5) AS INTEGER) AS next_order_date,
       CAST(DATE '2025-06-30' - (last_order_date + CAST(floor(med + 0.5) AS INTEGER)) AS INTEGER) AS days_overdue
FROM m
"""


def customer_survival(sales: DataFrame, as_of: str | dt.date = AS_OF, idle_days: int = 365) -> DataFrame:
    """Share of customers still buying a number of months after their first purchase (Kaplan-Meier estimate).

    A lifetime is counted in calendar months from the first invoice to the last. Customers whose last invoice
    lies more than ``idle_days`` before ``as_of`` have stopped; the lifetimes of all others are censored: they
    count as at risk up to there and say nothing about later. Months in which nobody stopped are listed too.
    """
    month = lambda day: F.year(day) * 12 + F.month(day)
    per = (sales.where("customer_id is not null").groupBy("customer_id")
           .agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"))
           .select((month("last") - month("first")).alias("month_n"), (F.datediff(_date(as_of), "last") > idle_days).alias("has_stopped")))
    ended = per.groupBy("month_n").agg(F.count_if("has_stopped").alias("stopped"), F.count_if(~F.col("has_stopped")).alias("censored"))
    months = ended.agg(F.max("month_n").alias("longest")).select(F.explode(F.sequence(F.lit(0), "longest")).alias("month_n"))
    # From here on there is one row per month of a lifetime.
    rows = months.join(ended, "month_n", "left").na.fill(0, ["stopped", "censored"])
    left = Window.orderBy(F.col("month_n").desc()).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("at_risk", F.sum(F.col("stopped") + F.col("censored")).over(left))
    kept = F.product(1 - dbl("stopped") / dbl("at_risk")).over(Window.orderBy("month_n").rowsBetween(Window.unboundedPreceding, 0))
    return (rows.select("month_n", "at_risk", "stopped", "censored", (100 * kept).alias("survival_pct"))
            .transform(sorted_small, "month_n"))


def run_rolling_active_customers(spark: SparkSession, star_dir: str) -> DataFrame:
    return rolling_active_customers(read_star(spark, star_dir).sales)


def run_next_order_due(spark: SparkSession, star_dir: str) -> DataFrame:
    return next_order_due(read_star(spark, star_dir).sales)


def run_customer_survival(spark: SparkSession, star_dir: str) -> DataFrame:
    return customer_survival(read_star(spark, star_dir).sales)
