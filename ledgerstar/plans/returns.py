"""Returned units matched to the purchases that they came from.

Think of the units that a customer bought of a product as a queue, numbered from 0 in the order of purchase.
Returns take units from its front, but none that was bought later. So the units that returns have taken are
always the first T of the queue, and a return takes a run of numbers. Runs of purchases and runs of returns are
laid over each other by sorting their starts: no purchase is compared with a return that it has no part in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.sources.tables import read_star

_ITEM = ("customer_id", "product_id")
_DOCUMENT = ("invoice_date", "invoice_id")


def match_returns(sales: DataFrame) -> DataFrame:
    """One row per return and purchase with the units matched between them, oldest purchase first.

    Lines are summed per customer, product, day and invoice: positive quantities are bought, negative ones
    returned. Returns are settled by day, then invoice, from units bought on that day or before. Units that find
    none, or whose customer is unknown, form a row without purchase. Per return the units add up to what was returned.

    Only products that a customer ever returned are sorted, a small part of all lines.
    """
    returned_items = sales.where("customer_id is not null and quantity < 0").select(*_ITEM).distinct()
    positive = lambda q: F.sum(F.when(q > 0, q).otherwise(0))
    quantity = F.col("quantity").cast("bigint")
    moves = (sales.where("customer_id is not null and quantity <> 0").select(*_ITEM, *_DOCUMENT, "quantity")
             .join(returned_items, list(_ITEM), "left_semi")
             .groupBy(*_ITEM, *_DOCUMENT).agg(positive(quantity).alias("bought"), positive(-quantity).alias("returned")))

    item = Window.partitionBy(*_ITEM)
    in_order = item.orderBy(*_DOCUMENT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = item.orderBy("invoice_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Taken so far: all that was returned, less the most that returns ever lacked.
    taken = F.col("_asked") + F.least(F.lit(0), F.min(F.col("_there") - F.col("_asked")).over(in_order))
    queued = (moves.withColumn("_there", F.sum("bought").over(by_day)).withColumn("_asked", F.sum("returned").over(in_order))
              .withColumn("_to", taken).withColumn("_from", F.coalesce(F.lag("_to").over(item.orderBy(*_DOCUMENT)), F.lit(0)))
              .withColumn("_bought_to", F.sum("bought").over(in_order)))

    document = F.struct(*_DOCUMENT)
    nothing = F.lit(None)
    run = lambda start, purchase, back, end, lacking: F.struct(
        start.cast("bigint").alias("start"), purchase.cast("struct<invoice_date:date,invoice_id:string>").alias("purchase"),
        back.cast("struct<invoice_date:date,invoice_id:string>").alias("back"), end.cast("bigint").alias("end"),
        lacking.cast("bigint").alias("lacking"))
    matched = F.col("_to") - F.col("_from")
    runs = F.array_compact(F.array(
        F.when(F.col("bought") > 0, run(F.col("_bought_to") - F.col("bought"), document, nothing, nothing, nothing)),
        F.when(matched > 0, run(F.col("_from"), nothing, document, F.col("_to"), nothing)),
        F.when(F.col("returned") > matched, run(nothing, nothing, document, nothing, F.col("returned") - matched))))
    starts = queued.select(*_ITEM, F.inline(runs))
    # From one start to the next, units belong to the last purchase and the last return begun. Lacking units sort first.
    up_to = item.orderBy(F.col("start").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = lambda c: F.last(F.when(F.col("start").isNotNull(), F.col(c)), ignorenulls=True).over(up_to)
    following = F.lead("start").over(item.orderBy(F.col("start").asc_nulls_first()))
    laid = starts.select(*_ITEM, "lacking", F.coalesce(begun("back"), "back").alias("_back"), begun("purchase").alias("_purchase"),
                         (F.least(following, begun("end")) - F.col("start")).alias("_units"))
    is_lacking = F.col("lacking").isNotNull()
    known = laid.where(is_lacking | (F.col("_units") > 0) & F.col("_back").isNotNull()).select(
        *_ITEM, F.col("_back.invoice_date").alias("return_date"), F.col("_back.invoice_id").alias("return_invoice_id"),
        F.when(~is_lacking, F.col("_purchase.invoice_date")).alias("purchase_date"),
        F.when(~is_lacking, F.col("_purchase.invoice_id")).alias("purchase_invoice_id"),
        F.coalesce("lacking", "_units").alias("units"))
    unknown = (sales.where("customer_id is null and quantity < 0").groupBy("product_id", *_DOCUMENT).agg(F.sum(-quantity).alias("units"))
               .select(F.lit(None).cast("string").alias("customer_id"), "product_id", F.col("invoice_date").alias("return_date"),
                       F.col("invoice_id").alias("return_invoice_id"), F.lit(None).cast("date").alias("purchase_date"),
                       F.lit(None).cast("string").alias("purchase_invoice_id"), "units"))
    return known.unionByName(unknown).withColumn("days_to_return", F.datediff("return_date", "purchase_date"))


def run_match_returns(spark: SparkSession, star_dir: str) -> DataFrame:
    return match_returns(read_star(spark, star_dir).sales)
