"""Hand-worked cases for the semantic traps of the reports (row lags, ties, bands, nulls, orphans)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerstar.functions.calendar import calendar_dimension
from ledgerstar.plans import customers as C
from ledgerstar.plans import kpis as K
from ledgerstar.plans import quality as Q
from ledgerstar.plans import regions as G
from ledgerstar.plans import revenue as R
from ledgerstar.sources import schema as S
from tests import rows as X


def test_month_over_month_lags_rows_not_months(spark):
    df = X.sales(spark, [X.line(invoice_id="a", invoice_date="2024-01-10", unit_price="100.00"),
                         X.line(invoice_id="b", invoice_date="2024-03-10", unit_price="150.00")])
    out = K.month_over_month(df).collect()
    assert [r.month for r in out] == ["2024-01", "2024-03"]
    assert out[1].prev_month_revenue == 100.0 and out[1].mom_growth_pct == 50.0


def test_moving_average_counts_rows(spark):
    rows = [X.line(invoice_id=str(i), invoice_date=d, unit_price=p)
            for i, (d, p) in enumerate([("2024-01-05", "10.00"), ("2024-02-05", "20.00"),
                                        ("2024-03-05", "60.00"), ("2024-04-05", "40.00")])]
    out = R.category_moving_average(X.sales(spark, rows), X.products(spark, [("A1", "P", "Cat", 1)])).collect()
    assert [r.moving_avg_3m for r in out] == [10.0, 15.0, 30.0, 40.0]


def test_budget_variance_missing_budget_is_zero(spark):
    budget = spark.createDataFrame([(2024, 2, "Cat", "DE-Nord", Decimal("50.00"), "EUR")], S.FACT_BUDGET)
    out = R.budget_variance(X.sales(spark, [X.line(unit_price="100.00")]), budget).collect()
    assert len(out) == 1
    assert (out[0].budget, out[0].actual, out[0].variance, out[0].variance_pct) == (0.0, 100.0, 100.0, None)


def test_cohort_offsets_are_calendar_months(spark):
    rows = [X.line(invoice_id="a", invoice_date="2024-01-31"), X.line(invoice_id="b", invoice_date="2024-02-01"),
            X.line(invoice_id="c", invoice_date="2025-01-15")]
    out = C.cohort_retention(X.sales(spark, rows)).collect()
    assert [(r.cohort_month, r.month_n, r.active_customers) for r in out] == [("2024-01", 0, 1), ("2024-01", 1, 1)]


def test_clv_order_value_is_mean_line_value(spark):
    rows = [X.line(unit_price="10.00"), X.line(unit_price="30.00")]
    out = C.clv_by_segment(X.sales(spark, rows), X.customers(spark, [("K1", "N", "DE", "Enterprise", "Ulm")])).collect()
    assert out[0].avg_order_value == 20.0 and out[0].avg_clv == 40.0


def test_rfm_frequency_ties_split_by_customer_id(spark):
    ids = [f"K{i}" for i in range(1, 8)]
    rows = [X.line(invoice_id=f"I{i}", customer_id=c, invoice_date="2024-05-01") for i, c in enumerate(ids)]
    cust = X.customers(spark, [(c, "N", "DE", "Enterprise", "Ulm") for c in ids])
    scores = C.rfm_scores_all(X.sales(spark, rows), cust).orderBy("customer_id").collect()
    assert [r.f_score for r in scores] == [1, 1, 2, 2, 3, 4, 5]


def test_churn_band_bounds(spark):
    as_of = dt.date(2025, 6, 30)
    idle = [-1, 30, 31, 365, 366]
    rows = [X.line(invoice_id=f"I{i}", customer_id=f"K{i}",
                   invoice_date=(as_of - dt.timedelta(days=d)).isoformat()) for i, d in enumerate(idle)]
    out = {r.status: r.customer_count for r in C.churn_bands(X.sales(spark, rows)).collect()}
    assert out == {"Active (0-30 days)": 2, "Warm (31-90 days)": 1, "At Risk (181-365 days)": 1,
                   "Churned (365+ days)": 1}


def test_unknown_country_with_zero_revenue(spark):
    cust = X.customers(spark, [("K1", "N", "FR", "Enterprise", "Paris")])
    rows = [X.line(unit_price="0.00", cost_total="0.00")]
    out = G.country_market_share(X.sales(spark, rows), cust).collect()
    assert out[0].country_name is None and out[0].margin_pct is None and out[0].market_share_pct is None


def test_executive_kpis_without_lines(spark):
    out = {r.kpi: r.value for r in K.executive_kpis(X.sales(spark, [])).collect()}
    assert len(out) == 7
    assert out["Total Orders"] == 0.0 and out["Products Sold"] == 0.0 and out["Total Revenue"] is None


def test_anomalies_population_deviation(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
    prices = ["10.00", "10.00", "10.00", "50.00"]
    rows = [X.line(invoice_id=f"I{i}", invoice_date=d, unit_price=p) for i, (d, p) in enumerate(zip(days, prices))]
    out = K.revenue_anomalies(X.sales(spark, rows)).collect()
    assert [(r.z_score, r.status) for r in out] == [(1.73, "WARNING")]
    flat = [X.line(invoice_id=f"I{i}", invoice_date=d) for i, d in enumerate(days)]
    assert K.revenue_anomalies(X.sales(spark, flat)).count() == 0


def test_discount_bands(spark):
    discounts = ["0.00", "10.00", "10.50", "20.00", "25.00", None]
    rows = [X.line(invoice_id=f"I{i}", discount_pct=d) for i, d in enumerate(discounts)]
    out = {r.discount_band: r.line_items for r in K.discount_impact(X.sales(spark, rows)).collect()}
    assert out == {"No Discount": 1, "1-10%": 1, "11-20%": 2, "21%+": 2}


def test_calendar_iso_week_and_weekday(spark):
    row = calendar_dimension(spark, "2024-12-30", "2024-12-30").collect()[0]
    assert (row.year, row.week_iso, row.day_of_week, row.day_name, row.date_key) == (2024, 1, 0, "Monday", 20241230)
    assert calendar_dimension(spark, "2024-01-01", "2025-12-31").count() == 731


def test_audit_reports_exactly_the_broken_rules(spark):
    cust = X.customers(spark, [("K1", "N", "DE", "Enterprise", "Ulm"), ("K1", "N", "DE", "Enterprise", "Ulm"),
                               ("K2", "M", "FR", "Enterprise", "Paris")])
    sales = X.sales(spark, [X.line(customer_id="K9")])
    out = {(r.table_name, r.rule): r.violations for r in Q.audit_constraints(X.star(spark, sales, cust)).collect()}
    assert len(out) == 12
    assert {k for k, v in out.items() if v} == {("dim_customer", "pk_customer_id"),
                                                ("dim_customer", "check_country_code"),
                                                ("fact_sales", "fk_customer_id")}


def test_repeated_lines_are_reported_not_removed(spark):
    rows = [X.line(), X.line(), X.line(invoice_id="other")]
    out = Q.repeated_sales_lines(X.sales(spark, rows)).collect()
    assert len(out) == 1 and out[0].copies == 2


def test_line_total_mismatch_rounding(spark):
    rows = [X.line(unit_price="806.96", discount_pct="25.00", line_total="605.00")]
    out = Q.line_total_mismatches(X.sales(spark, rows)).collect()
    assert out[0].expected_total == Decimal("605.22") and out[0].difference == Decimal("-0.22")


def test_rep_without_known_customers_has_zero_accounts(spark):
    rows = [X.line(invoice_id="a", customer_id=None, rep_id="V1"), X.line(invoice_id="b", customer_id="K1", rep_id="V2")]
    reps_df = X.reps(spark, [("V1", "Anna", "DE-Nord"), ("V2", "Bert", "DE-Nord")])
    out = {r.rep_name: (r.accounts, r.deals) for r in G.sales_rep_performance(X.sales(spark, rows), reps_df).collect()}
    assert out == {"Anna": (0, 1), "Bert": (1, 1)}


@pytest.mark.parametrize("num, den, places, percent, expected", [
    ("1229.87", 2, 2, False, 614.94), ("24465.03", 6, 2, False, 4077.51), ("11754.90", 36, 2, False, 326.53),
    ("0.57", "2.40", 1, True, 23.8), ("-1229.87", 2, 2, False, -614.94), ("1.00", 0, 2, False, None), (None, 2, 1, True, None)])
def test_quotients_halfway_round_away_from_zero(spark, num, den, places, percent, expected):
    from ledgerstar.functions.measures import rounded_pct, rounded_ratio

    row = spark.createDataFrame([(num and Decimal(num), Decimal(den))], "n decimal(28,2), d decimal(18,2)")
    assert row.select((rounded_pct if percent else rounded_ratio)("n", "d", places)).first()[0] == expected


def test_customer_360_rounds_the_mean_line_exactly(spark):
    s = X.star(spark, X.sales(spark, [X.line(line_total="1000.00"), X.line(line_total="229.87")]))
    assert C.customer_360(s.sales, s.customers).first().avg_line_value == 614.94


def test_small_reports_by_hand(spark):
    lines = [X.line("RE1", "2024-01-10", line_total="30.00", quantity=3), X.line("RE1", "2024-01-10", line_total="10.00"),
             X.line("RE2", "2024-02-05", "K2", line_total="20.00"), X.line("RE3", "2025-01-07", line_total="60.00")]
    s = X.star(spark, X.sales(spark, lines),
               customers_df=X.customers(spark, [("K1", "A", "DE", "Enterprise", "Ulm"), ("K2", "B", "AT", "Enterprise", "Wien")]))
    invoices = {r.invoice_id: r for r in K.invoice_summary(s.sales).collect()}
    assert len(invoices) == 3 and invoices["RE1"].lines == 2
    trend = {(r.country_code, r.month): r for r in G.country_monthly_trend(s.sales, s.customers).collect()}
    assert trend["AT", "2024-02"].revenue == 20.0 and ("AT", "2024-01") not in trend
    orders = {r.month: r for r in K.order_velocity(s.sales).collect()}
    assert orders["2024-01"].total_orders == 1 and orders["2024-01"].avg_order_value == 40.0
    yoy = {(r.year, r.month): r for r in R.category_monthly_yoy(s.sales, s.products).collect()}
    assert len(yoy) == 3
    monthly = C.customer_monthly_revenue(s.sales).collect()
    assert sorted(r.revenue for r in monthly) == [20.0, 40.0, 60.0]
