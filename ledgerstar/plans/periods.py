"""Accounting periods of the group, closed month by month.

A month stays open for some days of the following month. A line booked later goes to the earliest month still open
when it was recorded, so the figures of a closed month are final. The ledger is only ever added to: each run stores
the lines recorded since the last one, and none of them can fall into a month that was closed by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.measures import dbl, month_text, sorted_small
from ledgerstar.plans.currency import GROUP_LINES_SQL, read_group_lines
from ledgerstar.session import new_work_dir
from ledgerstar.sources.versioned import committed_versions, write_version

OPEN_DAYS = 7  # of the following month


def accounting_period(open_days: int = OPEN_DAYS) -> Column:
    """yyyy-MM of the invoice month or of the earliest month open at ``recorded_at`` (UTC), whichever is later."""
    recorded = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int"))
    return month_text(F.greatest("invoice_date", F.date_sub(recorded, open_days)))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    """Every stored line with its ``period``, or None before the first run."""
    runs = committed_versions(spark, ledger_dir)
    return spark.read.parquet(*runs) if runs else None


def post_lines(lines: DataFrame, ledger_dir: str, recorded_before: dt.datetime | None = None) -> DataFrame:
    """Store the lines that were recorded since the last run under their period, and return the whole ledger.

    ``lines`` come from :func:`ledgerstar.plans.currency.group_lines`; those without a rate are left out.
    ``recorded_before`` is the instant up to which booking is complete (None: for all lines given). What is stored
    stays: a later change to a line or a rate has to be booked as a line of its own.
    """
    spark = lines.sparkSession
    new = lines.where("revenue_eur is not null")
    if recorded_before is not None:
        new = new.where(F.col("recorded_at") < F.lit(recorded_before))
    stored = read_ledger(spark, ledger_dir)
    newest = stored and stored.agg(F.max("recorded_at")).first()[0]
    if newest is not None:
        new = new.where(F.col("recorded_at") > F.lit(newest))
    posted = new.withColumn("period", accounting_period())
    # Files hold few periods each, so that a filter on the period skips the others; a busy period gets several files.
    write_version(posted.repartitionByRange("period", "recorded_at", "invoice_id"), ledger_dir, sort_within=["period"])
    return read_ledger(spark, ledger_dir)


def period_totals(ledger: DataFrame) -> DataFrame:
    """Per period: its lines, and revenue in euros from lines invoiced in it and in earlier months."""
    own = month_text() == F.col("period")
    revenue = lambda of: F.coalesce(F.sum(F.when(of, F.col("revenue_eur"))), F.lit(0))
    return (ledger.groupBy("period").agg(F.count(F.lit(1)).alias("lines"), revenue(own).alias("own"), revenue(~own).alias("prior"))
            .select("period", "lines", dbl("own").alias("own_revenue_eur"), dbl("prior").alias("prior_revenue_eur"),
                    dbl(F.col("own") + F.col("prior")).alias("revenue_eur"))
            .transform(sorted_small, "period"))


def run_close_accounting_periods(spark: SparkSession, star_dir: str) -> DataFrame:
    return period_totals(post_lines(read_group_lines(spark, star_dir), new_work_dir(spark, "ledger")))


CLOSE_ACCOUNTING_PERIODS_SQL = f"""
WITH l AS (SELECT date_trunc('month', invoice_date) AS invoiced, revenue_eur, timezone('UTC', recorded_at) AS recorded
           FROM ({GROUP_LINES_SQL}) WHERE revenue_eur IS NOT NULL),
o AS (SELECT *, date_trunc('month', recorded) - CASE WHEN day(recorded) <= 7 THEN INTERVAL 1 MONTH ELSE INTERVAL 0 MONTH END AS first_open FROM l),
p AS (SELECT *, greatest(invoiced, first_open) AS period FROM o)
SELECT strftime(period, '%Y-%m') AS period, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(revenue_eur) FILTER (WHERE invoiced = period), 0) AS DOUBLE) AS own_revenue_eur,
       CAST(coalesce(sum(revenue_eur) FILTER (WHERE invoiced < period), 0) AS DOUBLE) AS prior_revenue_eur,
       CAST(sum(revenue_eur) AS DOUBLE) AS revenue_eur
FROM p GROUP BY 1 ORDER BY 1
"""
