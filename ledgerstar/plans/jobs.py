"""Batch jobs over the star: defaults, partitioned writes, feed merge, KPI refresh, star load,
report pack and view registration.

Every job that stores a table writes a new snapshot version (``ledgerstar.sources.versioned``):
reruns and restarts never see a half-written table and never need to delete anything.

Month layout: tables partitioned by invoice month are first range-partitioned on (year, month,
date_key, row hash). A busy month is spread over many tasks (the row hash splits even one hot day),
each task writes few partition folders, and each file is sorted by date_key.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstar.functions.calendar import calendar_dimension
from ledgerstar.functions.measures import dbl, sorted_small
from ledgerstar.plans import customers, feed, kpis, products, regions, revenue
from ledgerstar.plans.feed import priced_from_catalogue, validated_order_lines, quarantine_order_lines
from ledgerstar.plans.quality import FACT_COLUMNS, audit_constraints
from ledgerstar.plans.views import sales_enriched
from ledgerstar.session import checkpoint_root, new_work_dir
from ledgerstar.sources import schema as S
from ledgerstar.sources.months import in_months, read_months, write_months
from ledgerstar.sources.tables import CALENDAR_END, CALENDAR_START, STAR_TABLES, Star, read_star, table_path
from ledgerstar.sources.versioned import read_latest, write_version

FEED_KEY = "feed_line_no"
STORED_FACT = T.StructType([*(S.FACT_SALES[c] for c in FACT_COLUMNS),
                            *(T.StructField(c, T.IntegerType()) for c in (FEED_KEY, "year", "month"))])
LOG = logging.getLogger(__name__)


# --------------------------------------------------------------------------- defaults

def apply_defaults(df: DataFrame, name: str) -> DataFrame:
    """Add the table's absent columns with their declared defaults (null when none is declared) and
    cast every column to the declared schema, in declared order. Explicit nulls stay null."""
    declared = S.RAW_TABLES[name]
    defaults = S.DEFAULTS.get(name, {})
    present = set(df.columns)
    cols = []
    for field in declared.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# --------------------------------------------------------------------------- month layout

def month_layout(df: DataFrame, date_col: str = "invoice_date", year_col: str = "year",
                 month_col: str = "month", sort_col: str = "date_key") -> DataFrame:
    """Add partition columns for the month of ``date_col`` and range-partition for the write."""
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    return (df.withColumn(year_col, F.year(date_col)).withColumn(month_col, F.month(date_col))
            .repartitionByRange(F.col(year_col), F.col(month_col), F.col(sort_col), tie))


def write_sales_partitioned(sales: DataFrame, table_dir: str) -> DataFrame:
    """Store the sales fact as a new version partitioned by invoice year and month, sorted by date_key
    within each partition. Returns (year, month, lines) per stored partition, read back from the files."""
    path = write_version(month_layout(sales), table_dir, ["year", "month"], ["date_key"])
    stored = sales.sparkSession.read.parquet(path)
    return stored.groupBy("year", "month").agg(F.count(F.lit(1)).alias("lines")).transform(sorted_small, "year", "month")


def read_partitioned_sales(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned sales table read back with the fact columns only."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def materialize_sales_enriched(star: Star, table_dir: str) -> DataFrame:
    """Store the enriched line view partitioned by invoice year and month (``invoice_year``,
    ``invoice_month`` folders) and return lines and revenue per stored partition."""
    view = sales_enriched(star)
    laid = month_layout(view, "invoice_date", "invoice_year", "invoice_month", "date_key")
    path = write_version(laid, table_dir, ["invoice_year", "invoice_month"], ["date_key"])
    stored = star.sales.sparkSession.read.parquet(path)
    return (stored.groupBy(F.col("invoice_year").alias("year"), F.col("invoice_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), dbl(F.sum("revenue")).alias("revenue"))
            .transform(sorted_small, "year", "month"))


# --------------------------------------------------------------------------- feed merge

@dataclass(frozen=True)
class MergeResult:
    table: DataFrame           # the stored fact table: fact columns plus year, month and feed_line_no
    path: str                  # the version written, with the replaced months
    touched_months: DataFrame  # (year, month) of every month whose lines changed


def merge_order_lines(star: Star, table_dir: str, replace: bool = False) -> MergeResult:
    """Upsert the feed's accepted lines into the sales fact stored under ``table_dir``.

    The first run, and every one with ``replace``, writes all months from ``star.sales``; others write
    only the months that the feed touches.
    Feed lines carry their (invoice_id, line_no) key: a stored feed line whose key appears in the
    feed again is replaced by the latest accepted version, or removed when that version is rejected.
    Fact rows that did not come from the feed are never touched. Rerunning gives the same table.
    """
    spark = star.sales.sparkSession
    checkpoint_root(spark)
    stored = None if replace else read_months(spark, table_dir, STORED_FACT)
    validated = validated_order_lines(star.order_lines, star.products).checkpoint()
    keys = validated.select(F.col("invoice_id").alias("_inv"), F.col("line_no").alias("_line"))
    match = (F.col("invoice_id") == F.col("_inv")) & (F.col(FEED_KEY) == F.col("_line"))
    accepted = (priced_from_catalogue(validated.where(F.col("reason").isNull()))
                .withColumnRenamed("line_no", FEED_KEY).select(*FACT_COLUMNS, FEED_KEY))
    dates = accepted.select("invoice_date")
    if stored is not None:
        dates = dates.unionByName(stored.where(F.col(FEED_KEY).isNotNull()).join(keys, match, "left_semi").select("invoice_date"))
    touched = dates.select(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")).distinct().checkpoint()
    if stored is None:
        months = None
        kept = star.sales.select(*FACT_COLUMNS).withColumn(FEED_KEY, F.lit(None).cast("int"))
    else:
        months = [tuple(r) for r in touched.collect()]
        lines = stored.where(in_months(months)).select(*FACT_COLUMNS, FEED_KEY)
        # Only rows that came from the feed carry a key, so original fact rows bypass the join.
        kept = lines.where(F.col(FEED_KEY).isNull()).unionByName(
            lines.where(F.col(FEED_KEY).isNotNull()).join(keys, match, "left_anti"))
    path = write_months(month_layout(kept.unionByName(accepted)), table_dir, months, ["date_key"])
    return MergeResult(read_months(spark, table_dir, STORED_FACT), path, touched)


def append_order_lines(star: Star, table_dir: str) -> DataFrame:
    """The fact table after merging the feed (fact columns only; rows compare as a multiset)."""
    return merge_order_lines(star, table_dir).table.select(*FACT_COLUMNS)


# --------------------------------------------------------------------------- KPI refresh

def store_monthly_kpis(sales: DataFrame, kpi_dir: str) -> str:
    return write_version(kpis.monthly_kpis(sales), kpi_dir)


def refresh_monthly_kpis(spark: SparkSession, kpi_dir: str, merged: MergeResult) -> DataFrame:
    """Recompute the stored monthly KPI rows of the months the merge touched, from all lines of those
    months (no other month's files are read), keep the other months' rows, insert new months, and store
    the result as a new version."""
    stored = read_latest(spark, kpi_dir)
    touched = merged.touched_months
    months = [tuple(r) for r in touched.collect()]
    fresh = kpis.monthly_kpis(merged.table.where(in_months(months)).select(*FACT_COLUMNS))
    touched_keys = touched.select(F.col("year").cast("string").alias("_y"), F.col("month").alias("_m"))
    keep = stored.join(touched_keys, (F.col("year") == F.col("_y")) & (F.col("month") == F.col("_m")), "left_anti")
    path = write_version(keep.unionByName(fresh), kpi_dir)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- report pack

def report_pack() -> dict:
    """The 22 standard reports with their default parameters, as functions of a ``Star``."""
    return {
        "monthly_revenue_yoy": lambda s: revenue.monthly_revenue_yoy(s.sales),
        "quarterly_revenue_ytd": lambda s: revenue.quarterly_revenue_ytd(s.sales),
        "category_moving_average": lambda s: revenue.category_moving_average(s.sales, s.products),
        "budget_variance": lambda s: revenue.budget_variance(s.sales, s.budget),
        "cohort_retention": lambda s: customers.cohort_retention(s.sales),
        "clv_by_segment": lambda s: customers.clv_by_segment(s.sales, s.customers),
        "rfm_segments": lambda s: customers.rfm_segments(s.sales, s.customers),
        "churn_bands": lambda s: customers.churn_bands(s.sales),
        "product_abc": lambda s: products.product_abc(s.sales, s.products),
        "category_performance": lambda s: products.category_performance(s.sales, s.products),
        "top_products_per_category": lambda s: products.top_products_per_category(s.sales, s.products),
        "cross_sell_pairs": lambda s: products.cross_sell_pairs(s.sales, s.products),
        "country_market_share": lambda s: regions.country_market_share(s.sales, s.customers),
        "country_monthly_trend": lambda s: regions.country_monthly_trend(s.sales, s.customers),
        "top_cities_per_country": lambda s: regions.top_cities_per_country(s.sales, s.customers),
        "segment_share_by_country": lambda s: regions.segment_share_by_country(s.sales, s.customers),
        "sales_rep_performance": lambda s: regions.sales_rep_performance(s.sales, s.reps),
        "executive_kpis": lambda s: kpis.executive_kpis(s.sales),
        "month_over_month": lambda s: kpis.month_over_month(s.sales),
        "revenue_anomalies": lambda s: kpis.revenue_anomalies(s.sales),
        "order_velocity": lambda s: kpis.order_velocity(s.sales),
        "discount_impact": lambda s: kpis.discount_impact(s.sales),
    }


MANIFEST_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("status", T.StringType()),
                                T.StructField("row_count", T.LongType())])


REPORTS_AT_ONCE = 4


def export_report_pack(star: Star, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Run the report pack, write each result to ``out_dir/<report>/`` and return the manifest
    (report, status, row_count). A failing report is recorded as 'failed' with 0 rows and the others
    continue, with the error in the log; empty results are written and counted as 0. The manifest is stored in ``out_dir/_manifest``.

    Some reports run at once, as each ends in steps of few tasks that leave most of a cluster idle."""
    spark = star.sales.sparkSession
    pack = report_pack()

    def run(name: str) -> tuple[str, str, int]:
        try:
            path = write_version(pack[name](star), f"{out_dir}/{name}")
            return name, "ok", spark.read.parquet(path).count()
        except Exception:
            LOG.exception("report %s failed", name)
            return name, "failed", 0

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        rows = list(pool.map(run, names or list(pack)))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    path = write_version(manifest.coalesce(1), f"{out_dir}/_manifest")
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- views

def register_views(star: Star) -> DataFrame:
    """Register the star tables and the four analytic views as temporary views for ad hoc SQL and
    return (name, row_count) for each registered name."""
    spark = star.sales.sparkSession
    frames = {
        "fact_sales": star.sales, "fact_budget": star.budget, "dim_customer": star.customers,
        "dim_product": star.products, "dim_sales_rep": star.reps, "dim_date": star.dates,
        "v_sales_enriched": sales_enriched(star), "v_monthly_kpis": kpis.monthly_kpis(star.sales),
        "v_customer_360": customers.customer_360(star.sales, star.customers),
        "v_product_performance": products.product_performance(star.sales, star.products),
    }
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    counts = [spark.sql(f"SELECT '{name}' AS name, count(*) AS row_count FROM {name}") for name in frames]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --------------------------------------------------------------------------- star load

def load_star(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Build the star from the raw tables under ``raw_dir`` into ``out_dir``.

    Typed reads with declared schemas, declared defaults, the calendar, validated and priced feed
    lines merged into the fact (partitioned by invoice month), quarantined feed lines with their
    reasons, and the constraint audit. Each table is stored as a new version of ``out_dir/<name>``.
    Returns (table_name, row_count) of the eight tables, counted from the stored files.
    """
    def load(role: str) -> DataFrame:
        if role == "dates":
            return calendar_dimension(spark, CALENDAR_START, CALENDAR_END)
        name = STAR_TABLES[role]
        # Read with the file's own columns: the declared schema would turn an absent column into nulls.
        return apply_defaults(spark.read.parquet(table_path(raw_dir, name)), name)

    star = Star(load)
    written = {}
    for name, df in (("dim_customer", star.customers), ("dim_product", star.products),
                     ("dim_sales_rep", star.reps), ("fact_budget", star.budget), ("dim_date", star.dates)):
        written[name] = write_version(df, f"{out_dir}/{name}")
    written["fact_sales"] = merge_order_lines(star, f"{out_dir}/fact_sales", replace=True).path
    written["order_lines_quarantine"] = write_version(quarantine_order_lines(star.order_lines, star.products),
                                                      f"{out_dir}/order_lines_quarantine")
    written["constraint_audit"] = write_version(audit_constraints(star), f"{out_dir}/constraint_audit")
    counts = [spark.read.parquet(p).select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for n, p in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --------------------------------------------------------------------------- runners

def run_write_sales_partitioned(spark: SparkSession, star_dir: str) -> DataFrame:
    return write_sales_partitioned(read_star(spark, star_dir).sales, new_work_dir(spark, "fact_sales"))


def run_materialize_sales_enriched(spark: SparkSession, star_dir: str) -> DataFrame:
    return materialize_sales_enriched(read_star(spark, star_dir), new_work_dir(spark, "sales_enriched"))


def run_append_order_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    return append_order_lines(read_star(spark, star_dir), new_work_dir(spark, "fact_sales"))


def run_refresh_monthly_kpis(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    kpi_dir = new_work_dir(spark, "monthly_kpis")
    store_monthly_kpis(star.sales, kpi_dir)
    merged = merge_order_lines(star, new_work_dir(spark, "fact_sales"))
    return refresh_monthly_kpis(spark, kpi_dir, merged)


def run_load_star(spark: SparkSession, star_dir: str) -> DataFrame:
    return load_star(spark, star_dir, new_work_dir(spark, "star"))


def run_export_report_pack(spark: SparkSession, star_dir: str) -> DataFrame:
    return export_report_pack(read_star(spark, star_dir), new_work_dir(spark, "reports"))


def run_register_views(spark: SparkSession, star_dir: str) -> DataFrame:
    return register_views(read_star(spark, star_dir))


# --------------------------------------------------------------------------- reference SQL

def _fact_select(alias: str = "") -> str:
    prefix = f"{alias}." if alias else ""
    return ", ".join(prefix + c for c in FACT_COLUMNS)


_MERGED_SQL = f"""
merged AS (
  SELECT {_fact_select()} FROM fact_sales
  UNION ALL
  SELECT {_fact_select()} FROM ({feed.INGEST_ORDER_LINES_SQL}))
"""

APPEND_ORDER_LINES_SQL = f"WITH {_MERGED_SQL} SELECT * FROM merged"

WRITE_SALES_PARTITIONED_SQL = """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS lines
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
"""

MATERIALIZE_SALES_ENRICHED_SQL = """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2
"""

REFRESH_MONTHLY_KPIS_SQL = (f"WITH {_MERGED_SQL}, "
                            + kpis.MONTHLY_KPIS_SQL.strip()[len("WITH "):].replace("FROM fact_sales", "FROM merged"))

LOAD_STAR_SQL = f"""
WITH {_MERGED_SQL}
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_sales_rep', count(*) FROM dim_sales_rep
UNION ALL SELECT 'fact_budget', count(*) FROM fact_budget
UNION ALL SELECT 'dim_date', CAST(date_diff('day', DATE '2024-01-01', DATE '2025-12-31') + 1 AS BIGINT)
UNION ALL SELECT 'fact_sales', count(*) FROM merged
UNION ALL SELECT 'order_lines_quarantine', count(*) FROM ({feed.QUARANTINE_ORDER_LINES_SQL})
UNION ALL SELECT 'constraint_audit', CAST(12 AS BIGINT)
"""

REGISTER_VIEWS_SQL = """
SELECT 'fact_sales' AS name, CAST(count(*) AS BIGINT) AS row_count FROM fact_sales
UNION ALL SELECT 'fact_budget', count(*) FROM fact_budget
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_sales_rep', count(*) FROM dim_sales_rep
UNION ALL SELECT 'dim_date', CAST(date_diff('day', DATE '2024-01-01', DATE '2025-12-31') + 1 AS BIGINT)
UNION ALL SELECT 'v_sales_enriched', count(*) FROM fact_sales
UNION ALL SELECT 'v_monthly_kpis', count(DISTINCT date_trunc('month', invoice_date)) FROM fact_sales
UNION ALL SELECT 'v_customer_360', count(*) FROM dim_customer
UNION ALL SELECT 'v_product_performance', count(*) FROM dim_product
"""
