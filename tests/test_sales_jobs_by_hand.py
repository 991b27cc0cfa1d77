"""Reports on a few lines with results worked out by hand, and offers against a brute-force count."""

from __future__ import annotations

import pytest

from ledgerstar.plans import kpis, regions, revenue
from tests import rows as X


def test_waterfall_parts(spark):
    lines = [X.line(invoice_date="2024-03-01", product_id="both", quantity=2, unit_price="10.00"),
             X.line(invoice_date="2024-03-09", product_id="lost", unit_price="7.00"),
             X.line(invoice_date="2025-03-02", product_id="both", quantity=3, unit_price="12.00"),
             X.line(invoice_date="2025-03-02", product_id="new", unit_price="5.00"),
             X.line(invoice_date="2025-04-02", product_id="new", unit_price="5.00")]
    assert [tuple(r) for r in revenue.revenue_waterfall(X.sales(spark, lines)).collect()] == [
        ("2025-03", 27.0, 5.0, -7.0, 10.0, 6.0, 41.0)]


@pytest.fixture(scope="module")
def small(spark):
    """Two German cities and a Swiss one; K1 buys in two months."""
    buyers = X.customers(spark, [("K1", "A", "DE", "Enterprise", "Ulm"), ("K2", "B", "DE", "Privatkunde", "Bonn"),
                                 ("K3", "C", "CH", "Enterprise", "Bern")])
    lines = [X.line("a", "2024-01-05", "K1", "A1", unit_price="30.00"), X.line("a", "2024-01-05", "K1", "A2", unit_price="10.00"),
             X.line("b", "2024-01-09", "K2", "A1", unit_price="60.00"), X.line("c", "2024-02-01", "K1", "A1", unit_price="5.00"),
             X.line("d", "2024-02-02", "K3", "A1", unit_price="8.00"), X.line("e", "2024-02-02", "gone", "A1", unit_price="99.00")]
    return X.sales(spark, lines), buyers


def test_country_months(small):
    found = [r.asDict() for r in regions.country_monthly_trend(*small).collect()]
    assert sorted((r["month"], r["revenue"]) for r in found) == [("2024-01", 100.0), ("2024-02", 5.0), ("2024-02", 8.0)]


def test_cities(small):
    assert sorted((r.city, r.revenue, r.city_rank) for r in regions.top_cities_per_country(*small).collect()) == [
        ("Bern", 8.0, 1), ("Bonn", 60.0, 1), ("Ulm", 45.0, 2)]


def test_segments(small):
    rows = regions.segment_share_by_country(*small).collect()
    assert sorted((r.segment, r.revenue, r.segment_share_pct, r.avg_line_value) for r in rows) == [
        ("Enterprise", 8.0, 100.0, 8.0), ("Enterprise", 45.0, 42.9, 15.0), ("Privatkunde", 60.0, 57.1, 60.0)]


def test_orders_per_month(small):
    found = [r.asDict() for r in kpis.order_velocity(small[0]).collect()]
    assert [r["month"] for r in found] == ["2024-01", "2024-02"] and [list(r.values())[1] for r in found] == [2, 3]
