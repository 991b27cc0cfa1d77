"""Revenue of the whole group in euros: own lines, and those of the branch that bills in other currencies.

A branch line converts at its currency's rate of the invoice day or, on days without one, at the latest earlier
rate. Rates are spread over the days on which they hold and joined by (currency, day): that table has one row per
currency and calendar day, so a currency with most of the lines never meets its rates in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.measures import dbl, month_text, sorted_small
from ledgerstar.session import new_work_dir
from ledgerstar.sources.tables import read_sales, table_path
from ledgerstar.sources.versioned import write_version

EURO = "EUR"


def daily_rates(rates: DataFrame, last_day: Column) -> DataFrame:
    """(currency, invoice_date, rate): each published rate on every day up to the next one, the newest up to ``last_day``.

    Copies of a rate count once.
    """
    published = rates.groupBy("currency", "rate_date").agg(F.max("rate_to_eur").alias("rate"))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    until = F.coalesce(F.date_sub(following, 1), F.greatest(last_day, "rate_date"))
    return (published.withColumn("_until", until)
            .select("currency", F.explode(F.sequence("rate_date", "_until")).alias("invoice_date"), "rate"))


def group_lines(sales: DataFrame, branch: DataFrame, rates: DataFrame) -> DataFrame:
    """All lines of both companies with ``is_branch`` and ``revenue_eur``, which is null where no rate is known.

    Own lines are in euros, whatever their currency column says. Currencies of the branch are compared as they are written.
    """
    in_euro = F.col("line_total").cast("decimal(38,8)")
    columns = [c for c in branch.columns if c in sales.columns]
    own = sales.select(*columns, F.lit(False).alias("is_branch"), in_euro.alias("revenue_eur"))
    home = branch.where(F.col("currency") == EURO).select(*columns, F.lit(True).alias("is_branch"), in_euro.alias("revenue_eur"))
    foreign = branch.where(~F.col("currency").eqNullSafe(EURO))
    days = daily_rates(rates, branch.agg(F.max("invoice_date")).scalar())
    converted = (foreign.join(days, ["currency", "invoice_date"], "left")
                 .select(*columns, F.lit(True).alias("is_branch"), (F.col("line_total") * F.col("rate")).cast("decimal(38,8)").alias("revenue_eur")))
    return own.unionByName(home).unionByName(converted)


def unconverted_lines(lines: DataFrame) -> DataFrame:
    """The branch's lines without a rate on or before their day, with their currency."""
    return lines.where("revenue_eur is null").drop("is_branch", "revenue_eur")


def revenue_in_reporting_currency(lines: DataFrame) -> DataFrame:
    """Monthly revenue in euros of own and branch lines (see :func:`group_lines`).

    Branch lines without a rate are counted in ``unconverted_lines`` and left out of the revenue; nothing is rounded.
    """
    revenue = lambda of: F.coalesce(F.sum(F.when(of, F.col("revenue_eur"))), F.lit(0))
    return (lines.groupBy(month_text().alias("month"))
            .agg(revenue(~F.col("is_branch")).alias("home"), revenue(F.col("is_branch")).alias("branch"),
                 F.count_if(F.col("revenue_eur").isNull()).alias("unconverted_lines"))
            .select("month", dbl("home").alias("home_revenue"), dbl("branch").alias("branch_revenue_eur"),
                    dbl(F.col("home") + F.col("branch")).alias("revenue_eur"), "unconverted_lines")
            .transform(sorted_small, "month"))


def read_group_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    branch, rates = (spark.read.parquet(table_path(star_dir, name)) for name in ("branch_sales", "exchange_rates"))
    return group_lines(read_sales(spark, star_dir), branch, rates)


def run_revenue_in_reporting_currency(spark: SparkSession, star_dir: str) -> DataFrame:
    """Monthly revenue in euros; lines without a rate are stored as a table of their own for follow-up."""
    lines = read_group_lines(spark, star_dir)
    write_version(unconverted_lines(lines), new_work_dir(spark, "unconverted_lines"))
    return revenue_in_reporting_currency(lines)


GROUP_LINES_SQL = """
SELECT invoice_date, recorded_at, false AS is_branch, CAST(line_total AS DECIMAL(38,8)) AS revenue_eur FROM fact_sales
UNION ALL
SELECT b.invoice_date, b.recorded_at, true,
       CASE WHEN b.currency = 'EUR' THEN CAST(b.line_total AS DECIMAL(38,8))
            ELSE CAST(b.line_total AS DECIMAL(18,2)) * (SELECT max_by(r.rate_to_eur, r.rate_date) FROM exchange_rates r
                                  WHERE r.currency = b.currency AND r.rate_date <= b.invoice_date) END
FROM branch_sales b
"""

REVENUE_IN_REPORTING_CURRENCY_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month,
       CAST(coalesce(sum(revenue_eur) FILTER (WHERE NOT is_branch), 0) AS DOUBLE) AS home_revenue,
       CAST(coalesce(sum(revenue_eur) FILTER (WHERE is_branch), 0) AS DOUBLE) AS branch_revenue_eur,
       CAST(coalesce(sum(revenue_eur), 0) AS DOUBLE) AS revenue_eur,
       CAST(count(*) FILTER (WHERE revenue_eur IS NULL) AS BIGINT) AS unconverted_lines
FROM ({GROUP_LINES_SQL}) GROUP BY 1 ORDER BY 1
"""
