"""What is bought together, and what is bought after what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.measures import dbl
from ledgerstar.operators.bundles import frequent_sets
from ledgerstar.sources.tables import read_star


def product_bundles(sales: DataFrame, min_support: int = 5) -> DataFrame:
    """Rules "who buys these products also buys that one" of every set of products on ``min_support`` invoices or more.

    One row per set and product in it. ``confidence``: share of the invoices with the other products that also
    hold this one; ``lift``: that share over the product's share of all invoices. Sets have no upper size.
    """
    sets = frequent_sets(sales, "invoice_id", "product_id", min_support).checkpoint()
    bundles = sets.where(F.size("items") > 1)
    rules = (bundles.select("items", "support", F.explode("items").alias("then_product"))
             .select(F.array_remove("items", F.col("then_product")).alias("_if"), "then_product", F.size("items").alias("products"), "support"))
    held = sets.select(F.col("items").alias("_if"), F.col("support").alias("_if_support"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("then_product"), F.col("support").alias("_then_support"))
    invoices = sales.select("invoice_id").distinct().count()
    confidence = dbl("support") / F.col("_if_support")
    return (rules.join(held, "_if").join(single, "then_product")
            .select(F.array_join("_if", ",").alias("if_products"), "then_product", "products", "support", confidence.alias("confidence"),
                    (confidence * F.lit(float(invoices)) / F.col("_then_support")).alias("lift")))


def purchase_sequences(sales: DataFrame, products: DataFrame, days: int = 90) -> DataFrame:
    """Which subcategories customers buy within ``days`` days after which, how often and how soon.

    A purchase is a customer, subcategory and day with a line of positive quantity. It is followed by a subcategory
    if the customer has a purchase of that 1 to ``days`` days later; the earliest one counts for ``avg_days``.

    Each purchase is the next one of its subcategory for a stretch of days before it. Purchases and stretches meet
    by customer and period of ``days`` days, so a customer's whole history is never compared with itself. What
    a customer bought on one day is a single row until the stretches are found.
    """
    known = products.where("subcategory is not null").select("product_id", "subcategory")
    bought = (sales.where("customer_id is not null and quantity > 0").select("customer_id", "product_id", F.unix_date("invoice_date").alias("day"))
              .distinct().join(known, "product_id").select("customer_id", "subcategory", "day").distinct())
    previous = F.lag("day").over(Window.partitionBy("customer_id", "subcategory").orderBy("day"))
    period = lambda day: F.floor(day / days).cast("int")
    start = F.greatest(F.coalesce(previous, F.col("day") - days), F.col("day") - days)
    following = (bought.select("customer_id", F.col("subcategory").alias("next_subcategory"), F.col("day").alias("_next"), start.alias("_start"))
                 .withColumn("_period", F.explode(F.sequence(period(F.col("_start")), period(F.col("_next") - 1)))))
    baskets = bought.groupBy("customer_id", "day").agg(F.collect_list("subcategory").alias("_bought"))
    pairs = (baskets.withColumn("_period", period(F.col("day"))).join(following, ["customer_id", "_period"])
             .where((F.col("day") >= F.col("_start")) & (F.col("day") < F.col("_next")))
             .withColumn("subcategory", F.explode("_bought"))
             .groupBy("subcategory", "next_subcategory")
             .agg(F.count(F.lit(1)).alias("followed"), F.sum(F.col("_next") - F.col("day")).alias("_days")))
    return (pairs.join(bought.groupBy("subcategory").agg(F.count(F.lit(1)).alias("purchases")), "subcategory")
            .select(F.col("subcategory").alias("first_subcategory"), "next_subcategory", "purchases", "followed",
                    (F.col("followed") * 100.0 / F.col("purchases")).cast("double").alias("followed_pct"),
                    (dbl("_days") / F.col("followed")).alias("avg_days")))


PURCHASE_SEQUENCES_SQL = """
WITH p AS (SELECT DISTINCT f.customer_id, d.subcategory, f.invoice_date AS day FROM fact_sales f JOIN dim_product d ON f.product_id = d.product_id
           WHERE f.customer_id IS NOT NULL AND f.quantity > 0 AND d.subcategory IS NOT NULL),
n AS (SELECT a.customer_id, a.subcategory, a.day, b.subcategory AS following, min(b.day) - a.day AS days
      FROM p a JOIN p b ON a.customer_id = b.customer_id AND b.day BETWEEN a.day + 1 AND a.day + 90 GROUP BY 1, 2, 3, 4)
SELECT n.subcategory AS first_subcategory, following AS next_subcategory, t.purchases, count(*) AS followed,
       count(*) * 100.0::DOUBLE / t.purchases AS followed_pct, avg(days) AS avg_days
FROM n JOIN (SELECT subcategory, count(*) AS purchases FROM p GROUP BY 1) t ON t.subcategory = n.subcategory GROUP BY 1, 2, 3
"""


def run_product_bundles(spark: SparkSession, star_dir: str) -> DataFrame:
    return product_bundles(read_star(spark, star_dir).sales)


def run_purchase_sequences(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return purchase_sequences(star.sales, star.products)
