"""Batch jobs: exact round trips, idempotent merges and counts that match the reports."""

from __future__ import annotations

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from ledgerstar.plans import jobs, kpis
from ledgerstar.plans.quality import FACT_COLUMNS
from ledgerstar.sources.months import read_months
from ledgerstar.sources.tables import read_star
from ledgerstar.sources.versioned import committed_versions, read_latest, write_version
from tests import rows as X


@pytest.fixture(scope="module")
def star(spark, sf0001):
    return read_star(spark, sf0001)


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_write_sales_partitioned_round_trip(spark, star):
    out_dir = tempfile.mkdtemp(prefix="sales-")
    parts = jobs.write_sales_partitioned(star.sales, out_dir)
    assert parts.agg(F.sum("lines")).first()[0] == star.sales.count()
    stored = jobs.read_partitioned_sales(spark, committed_versions(spark, out_dir)[-1])
    assert stored.schema == star.sales.select(*FACT_COLUMNS).schema
    assert _same_multiset(stored, star.sales)


def test_materialized_enriched_view_matches_lines(spark, star):
    out = jobs.materialize_sales_enriched(star, tempfile.mkdtemp(prefix="enriched-"))
    totals = out.agg(F.sum("lines"), F.sum("revenue")).first()
    expected = star.sales.agg(F.count(F.lit(1)), F.sum("line_total")).first()
    assert totals[0] == expected[0] and abs(totals[1] - float(expected[1])) < 1e-6


def test_refresh_equals_full_recompute(spark, star):
    kpi_dir = tempfile.mkdtemp(prefix="kpi-")
    jobs.store_monthly_kpis(star.sales, kpi_dir)
    merged = jobs.merge_order_lines(star, tempfile.mkdtemp(prefix="merge-"))
    refreshed = jobs.refresh_monthly_kpis(spark, kpi_dir, merged)
    full = kpis.monthly_kpis(merged.table.select(*FACT_COLUMNS))
    assert _same_multiset(refreshed.select(*full.columns), full)


def test_interrupted_write_is_ignored(spark, star):
    table_dir = tempfile.mkdtemp(prefix="versions-")
    good = write_version(star.budget, table_dir)
    os.makedirs(os.path.join(table_dir, "v9999999999999-partial"))
    versions = committed_versions(spark, table_dir)
    assert len(versions) == 1 and versions[0].endswith(os.path.basename(good))
    assert read_latest(spark, table_dir).count() == star.budget.count()


def test_report_pack_manifest(spark, star):
    out = {r.report: r for r in jobs.export_report_pack(star, tempfile.mkdtemp(prefix="pack-"),
                                                         ["monthly_revenue_yoy", "churn_bands"]).collect()}
    assert out["monthly_revenue_yoy"].status == "ok"
    assert out["monthly_revenue_yoy"].row_count == kpis.monthly_kpis(star.sales).count()
    assert out["churn_bands"].row_count > 0


def test_register_views_counts(spark, star):
    out = {r.name: r.row_count for r in jobs.register_views(star).collect()}
    assert len(out) == 10 and out["fact_sales"] == star.sales.count() and out["dim_date"] == 731
    assert spark.sql("SELECT count(*) FROM v_sales_enriched").first()[0] == star.sales.count()


def test_apply_defaults_fills_only_absent_columns(spark, star):
    filled = jobs.apply_defaults(star.sales.drop("discount_pct", "currency"), "fact_sales")
    assert filled.columns == list(FACT_COLUMNS)
    assert filled.where((F.col("discount_pct") != 0) | (F.col("currency") != "EUR")).count() == 0
    assert _same_multiset(jobs.apply_defaults(star.sales, "fact_sales"), star.sales)


def test_later_feed_replaces_and_removes_merged_lines(spark):
    import datetime as dt

    from ledgerstar.sources import schema as S
    from tests import rows as X

    t = dt.datetime(2025, 7, 2, 9, 0, 0)
    first = [("RE1", 1, "2025-07-02", "K1", "A1", "V1", "2", "0", "EUR", t),
             ("RE2", 1, "2025-07-02", "K1", "A1", "V1", "1", "0", "EUR", t)]
    second = [("RE1", 1, "2025-07-02", "K1", "A1", "V1", "3", "0", "EUR", t + dt.timedelta(hours=1)),
              ("RE2", 1, "2025-07-02", "K1", "A1", "V1", "0", "0", "EUR", t + dt.timedelta(hours=1))]
    products = X.products(spark, [("A1", "P1", "Cat", 1)])
    sales = X.sales(spark, [X.line(invoice_id="OLD", invoice_date="2025-06-30")])
    table_dir = tempfile.mkdtemp(prefix="merge-")
    files = []
    for feed_rows in (first, second):
        star = X.star(spark, sales, products_df=products)
        star = star.__class__(sales=star.sales, customers=star.customers, products=star.products, reps=star.reps,
                              budget=star.budget, dates=star.dates,
                              order_lines=spark.createDataFrame(feed_rows, S.ORDER_LINES))
        merged = jobs.merge_order_lines(star, table_dir)
        files.append({f for f in merged.table.inputFiles() if "month=6" in f})
    assert files[0] == files[1] and files[0]  # the untouched month keeps its files
    out = sorted((r.invoice_id, r.quantity) for r in merged.table.collect())
    assert out == [("OLD", 1), ("RE1", 3)]
    assert {(r.year, r.month) for r in merged.touched_months.collect()} == {(2025, 7)}
    # A merge that stops after writing its lines and before the index changes nothing.
    write_version(merged.table.limit(1), table_dir, ["year", "month"])
    assert _same_multiset(read_months(spark, table_dir, jobs.STORED_FACT), merged.table)
    # Once the feed rejects a month's only line, the month is empty.
    gone = star.__class__(sales=star.sales, customers=star.customers, products=star.products, reps=star.reps,
                          budget=star.budget, dates=star.dates, order_lines=spark.createDataFrame(
                              [("RE1", 1, "2025-07-02", "K1", "A1", "V1", "0", "0", "EUR", t + dt.timedelta(hours=2))], S.ORDER_LINES))
    assert [r.invoice_id for r in jobs.merge_order_lines(gone, table_dir).table.collect()] == ["OLD"]


def test_read_table_csv_with_declared_schema(spark, star):
    from ledgerstar.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="csv-")
    (star.reps.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/reps"))
    back = read_table(spark, "dim_sales_rep", f"{folder}/reps", fmt="csv")
    assert back.schema == star.reps.schema
    assert _same_multiset(back, star.reps)


def _write_raw(star, folder, sales, products=None):
    tables = {"fact_sales": sales, "order_lines": star.order_lines, "dim_customer": star.customers,
              "dim_product": products or star.products, "dim_sales_rep": star.reps, "fact_budget": star.budget}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reload_replaces_the_fact_and_fills_absent_columns(spark, star):
    full = _write_raw(star, tempfile.mkdtemp(prefix="raw-"), star.sales)
    part = _write_raw(star, tempfile.mkdtemp(prefix="raw-"), star.sales.where("day(invoice_date) < 9").drop("currency"),
                      star.products.drop("is_active"))
    used, fresh = tempfile.mkdtemp(prefix="star-"), tempfile.mkdtemp(prefix="star-")
    jobs.load_star(spark, full, used)
    reloaded = {tuple(r) for r in jobs.load_star(spark, part, used).collect()}
    assert reloaded == {tuple(r) for r in jobs.load_star(spark, part, fresh).collect()}
    assert _same_multiset(read_latest(spark, f"{used}/fact_sales"), read_latest(spark, f"{fresh}/fact_sales"))
    assert read_latest(spark, f"{used}/dim_product").where("is_active is distinct from 1").count() == 0
    assert read_latest(spark, f"{used}/fact_sales").where("currency is null").count() == 0


def test_a_failing_report_is_logged_and_the_rest_goes_on(spark, star, monkeypatch, caplog):
    def broken(_):
        raise ValueError("no such column")

    pack = {"broken": broken, "churn_bands": jobs.report_pack()["churn_bands"]}
    monkeypatch.setattr(jobs, "report_pack", lambda: pack)
    out = {r.report: (r.status, r.row_count > 0) for r in jobs.export_report_pack(star, tempfile.mkdtemp(prefix="pack-")).collect()}
    assert out == {"broken": ("failed", False), "churn_bands": ("ok", True)}
    assert "report broken failed" in caplog.text and "no such column" in caplog.text


def test_versions_follow_each_other_when_the_clock_is_behind(spark, star, monkeypatch):
    import time

    table_dir = tempfile.mkdtemp(prefix="versions-")
    write_version(star.budget, table_dir)
    monkeypatch.setattr(time, "time", lambda: 1.0)
    second = write_version(star.reps, table_dir)
    assert committed_versions(spark, table_dir)[-1].endswith(second.rpartition("/")[2])


def test_reports_of_the_pack_run_at_once(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=20)

    def report(star):
        both.wait()
        return spark.range(3)

    monkeypatch.setattr(jobs, "report_pack", lambda: {"first": report, "second": report})
    out = jobs.export_report_pack(X.star(spark, X.sales(spark, [X.line()])), str(tmp_path))
    assert {tuple(r) for r in out.collect()} == {("first", "ok", 3), ("second", "ok", 3)}
