"""Monthly budgets spread over days, exact to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.plans.kpis import weekday_revenue
from ledgerstar.sources.tables import read_star

_BUDGET = ("year", "month", "category", "region")


def daily_budget(budget: DataFrame, sales: DataFrame) -> DataFrame:
    """Each month's budget per category and region on the days of the month, by the weekday pattern of past sales.

    Budget rows with the same month, category and region are added up; those without a month from 1 to 12 are left
    out. A day weighs what its weekday brings in on average; if no weekday of a month brings in anything, its days
    weigh the same. Shares are whole cents, rounded down, and the cents left over go to the days that lost most by
    that, earlier days first. So the days add up to the budget exactly. There are as many rows as budgets have days.
    """
    cents = lambda amount: F.round(amount * 100).cast("decimal(18,0)")
    months = (budget.where("month between 1 and 12").groupBy(*_BUDGET).agg(F.sum("budget_amount").alias("_amount"))
              .withColumn("_cents", cents(F.col("_amount")))
              .withColumn("_first", F.make_date("year", "month", F.lit(1))))
    days = months.select(*_BUDGET, "_cents", F.explode(F.sequence("_first", F.last_day("_first"))).alias("day"))
    weekdays = weekday_revenue(sales).select(F.col("day_of_week").alias("_weekday"), cents(F.col("avg_daily_revenue")).alias("_average"))
    month = Window.partitionBy(*_BUDGET)
    average = F.greatest(F.coalesce("_average", F.lit(0)), F.lit(0)).cast("decimal(18,0)")
    weighed = (days.withColumn("_weekday", F.weekday("day")).join(weekdays, "_weekday", "left").withColumn("_average", average)
               .withColumn("_weight", F.when(F.max("_average").over(month) > 0, F.col("_average")).otherwise(F.lit(1).cast("decimal(18,0)")))
               .withColumn("_all", F.sum("_weight").over(month).cast("decimal(20,0)")))
    # Whole-number division: what exceeds a multiple of all weights is the remainder, never negative.
    product = F.col("_cents") * F.col("_weight")
    shared = (weighed.withColumn("_rest", F.pmod(product, F.col("_all")))
              .withColumn("_share", F.expr("(_cents * _weight - _rest) div _all")))
    left = F.col("_cents") - F.sum("_share").over(month)
    place = F.row_number().over(month.orderBy(F.col("_rest").desc(), "day"))
    whole = F.col("_share") + F.when(place <= left, 1).otherwise(0)
    return shared.select("day", "category", "region", (whole.cast("decimal(18,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(18,2)")
                         .alias("daily_budget"))


def run_daily_budget(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return daily_budget(star.budget, star.sales)
