"""Derived columns recomputed from published report aggregates, and revenue reconciling across reports.

Each published period total is loaded as one sales line, so the report's derived column (growth,
running total, moving average, variance, share) can be checked against the published figure.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerstar.plans import customers, kpis, regions, revenue
from ledgerstar.sources import schema as S
from ledgerstar.sources.tables import read_star
from tests import rows as X


def _months(start_year: int, start_month: int, totals: list[str]):
    out = []
    for i, total in enumerate(totals):
        y, m = divmod(start_month - 1 + i, 12)
        out.append(X.line(invoice_id=f"M{i}", invoice_date=f"{start_year + y}-{m + 1:02d}-15", unit_price=total))
    return out


def test_year_over_year_growth(spark):
    totals = ["3210305.77"] + ["1000000.00"] * 11 + ["2920273.87"]
    out = revenue.monthly_revenue_yoy(X.sales(spark, _months(2024, 1, totals))).collect()
    assert out[-1].prev_year_revenue == 3210305.77 and out[-1].yoy_growth_pct == -9.0


def test_year_to_date(spark):
    rows = [X.line(invoice_id="a", invoice_date="2024-02-01", unit_price="8677899.18"),
            X.line(invoice_id="b", invoice_date="2024-05-01", unit_price="9124048.76")]
    out = revenue.quarterly_revenue_ytd(X.sales(spark, rows)).collect()
    assert out[1].ytd_revenue == pytest.approx(17801947.94, abs=1e-6)


def test_moving_average(spark):
    rows = _months(2024, 1, ["121530.93", "114065.28", "103047.99"])
    out = revenue.category_moving_average(X.sales(spark, rows), X.products(spark, [("A1", "P", "Cat", 1)])).collect()
    assert out[2].moving_avg_3m == 112881.40


def test_budget_variance(spark):
    budget = spark.createDataFrame([(2024, 1, "Cat", "DE-Nord", Decimal("817760.14"), "EUR")], S.FACT_BUDGET)
    out = revenue.budget_variance(X.sales(spark, _months(2024, 1, ["3210305.77"])), budget).collect()
    assert out[0].variance == pytest.approx(2392545.63, abs=1e-6) and out[0].variance_pct == 292.6


def test_market_shares(spark):
    cust = X.customers(spark, [("K1", "A", "DE", "Enterprise", "Ulm"), ("K2", "B", "AT", "Enterprise", "Wien"),
                               ("K3", "C", "CH", "Enterprise", "Bern")])
    rows = [X.line(invoice_id="a", customer_id="K1", unit_price="34626396.99"),
            X.line(invoice_id="b", customer_id="K2", unit_price="11092044.76"),
            X.line(invoice_id="c", customer_id="K3", unit_price="7318607.50")]
    out = {r.country_code: r.market_share_pct for r in regions.country_market_share(X.sales(spark, rows), cust).collect()}
    assert out == {"DE": 65.3, "AT": 20.9, "CH": 13.8}


def test_month_over_month_growth(spark):
    out = kpis.month_over_month(X.sales(spark, _months(2024, 1, ["3210305.77", "2454269.30"]))).collect()
    assert out[1].mom_growth_pct == -23.6


def test_cohort_sizes_sum_to_buyers(spark, sf0001):
    sales = read_star(spark, sf0001).sales
    sizes = {r.cohort_month: r.cohort_size for r in customers.cohort_retention(sales).collect() if r.month_n == 0}
    buyers = sales.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert sum(sizes.values()) == buyers
