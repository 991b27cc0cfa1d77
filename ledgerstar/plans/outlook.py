"""How likely each customer is to buy in the coming quarter, learned from how past quarters turned out."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.sources.tables import read_sales

CUT_OFF = dt.date(2025, 3, 31)
PAST_QUARTERS = 3
RECENT_DAYS = 91
SIGNALS = ["order_rate", "recent_orders", "idle"]


def known_orders(sales: DataFrame, cut_off: dt.date) -> DataFrame:
    """(customer_id, day, known_from) of each invoice with a line dated and recorded up to ``cut_off``, days in UTC."""
    recorded = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int"))
    known = F.greatest("invoice_date", recorded)
    return (sales.where("customer_id is not null").withColumn("_known", known).where(F.col("_known") <= F.lit(cut_off))
            .groupBy("customer_id", "invoice_id").agg(F.min("invoice_date").alias("day"), F.min("_known").alias("known_from")))


def buying_signals(orders: DataFrame, cut_offs: list[dt.date]) -> DataFrame:
    """One row per cut-off and customer with an order known by then: what was known, and whether an order followed within
    the next three months (as far as ``orders`` tell)."""
    at = F.explode(F.array(*[F.lit(c) for c in cut_offs])).alias("cut_off")
    known, age = F.col("known_from") <= F.col("cut_off"), F.datediff("cut_off", "day")
    follows = (F.col("day") > F.col("cut_off")) & (F.col("day") <= F.last_day(F.add_months("cut_off", 3)))
    per = (orders.select("*", at).groupBy("cut_off", "customer_id")
           .agg(F.count_if(known).alias("known_orders"), F.count_if(known & (age < RECENT_DAYS)).alias("recent"),
                F.min(F.when(known, age)).alias("idle_days"), F.max(follows.cast("int")).alias("bought"))
           .where("known_orders > 0"))
    # Earlier cut-offs look back on a shorter time, so orders are taken per quarter observed.
    quarters = (F.datediff("cut_off", orders.agg(F.min("day")).scalar()) + 1) / RECENT_DAYS
    return (per
            .select("cut_off", "customer_id", "known_orders", "bought", F.log(F.col("known_orders") / quarters + 0.1).alias("order_rate"),
                    F.log1p("recent").alias("recent_orders"), F.log1p("idle_days").alias("idle")))


def predict_next_quarter_buyers(sales: DataFrame, cut_off: dt.date = CUT_OFF, past_quarters: int = PAST_QUARTERS) -> DataFrame:
    """``known_orders`` and the ``probability`` of a purchase in the three months after ``cut_off`` (the end of a month).

    A logistic model learns from the ``past_quarters`` quarters up to ``cut_off`` what customers did after looking as they
    did. Lines dated or recorded after ``cut_off`` play no part. Without any past quarter to learn from, all have 0.5.
    """
    orders = known_orders(sales, cut_off)
    ends = [(cut_off.replace(day=1) + dt.timedelta(days=31)).replace(day=1)]
    for _ in range(3 * past_quarters):
        ends.append((ends[-1] - dt.timedelta(days=1)).replace(day=1))
    past = [first - dt.timedelta(days=1) for first in ends[3::3]]
    assemble = VectorAssembler(inputCols=SIGNALS, outputCol="signals")
    learned = assemble.transform(buying_signals(orders, past)).select("signals", F.col("bought").cast("double").alias("label")).persist()
    now = assemble.transform(buying_signals(orders, [cut_off]))
    try:
        if learned.isEmpty():
            return now.select("customer_id", "known_orders", F.lit(0.5).alias("probability"))
        model = LogisticRegression(featuresCol="signals", regParam=0.001).fit(learned)
    finally:
        learned.unpersist()
    return model.transform(now).select("customer_id", "known_orders", vector_to_array("probability")[1].alias("probability"))


def run_predict_next_quarter_buyers(spark: SparkSession, star_dir: str) -> DataFrame:
    return predict_next_quarter_buyers(read_sales(spark, star_dir))
