"""Activity reports on cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerstar.plans import activity
from ledgerstar.sources.tables import read_star
from tests import rows as X


def buys(spark, **days: list[str]):
    return X.sales(spark, [X.line(f"{c}{d}", d, c) for c, dates in days.items() for d in dates])


def test_active_customers_join_and_lapse(spark):
    sales = buys(spark, K1=["2024-01-01", "2024-01-31", "2024-03-02"], K2=["2024-01-02"]).unionByName(
        X.sales(spark, [X.line("x", "2024-05-01", None)]))  # no customer: neither counted nor part of the calendar
    rows = {r.day.isoformat(): tuple(r)[1:] for r in activity.rolling_active_customers(sales).collect()}
    assert len(rows) == 62 and {d: r for d, r in rows.items() if r[1] or r[2]} == {
        "2024-01-01": (1, 1, 0), "2024-01-02": (2, 1, 0), "2024-02-01": (1, 0, 1), "2024-03-01": (0, 0, 1), "2024-03-02": (1, 1, 0)}
    before = 0
    for active, joined, lapsed in (rows[d] for d in sorted(rows)):
        before += joined - lapsed
        assert active == before


def test_next_order_follows_the_median_gap(spark):
    sales = buys(spark, K1=["2025-06-01", "2025-06-01", "2025-06-04", "2025-06-08"], K2=["2025-06-10"],
                 K3=["2025-06-01", "2025-06-11", "2025-07-10"]).unionByName(
        X.sales(spark, [X.line("r", "2025-06-29", "K1", quantity=-1), X.line("n", "2025-06-29", None)]))
    day = dt.date.fromisoformat
    assert sorted(tuple(r) for r in activity.next_order_due(sales).collect()) == [
        ("K1", 3, day("2025-06-08"), 3.5, day("2025-06-12"), 18), ("K2", 1, day("2025-06-10"), None, None, None),
        ("K3", 3, day("2025-07-10"), 19.5, day("2025-07-30"), -30)]


def test_survival_counts_censored_customers_until_they_leave(spark):
    # Five customers: lifetimes of 0 and 1 month stopped, 1 and 3 months still buying, 3 months stopped.
    sales = buys(spark, K1=["2024-01-31"], K2=["2024-01-31", "2024-02-01"], K3=["2025-05-01", "2025-06-30"], K4=["2025-03-01", "2025-06-01"],
                 K5=["2024-01-05", "2024-04-30"])
    rows = [tuple(r) for r in activity.customer_survival(sales).collect()]
    assert [r[:4] for r in rows] == [(0, 5, 1, 0), (1, 4, 1, 1), (2, 2, 0, 0), (3, 2, 1, 1)]
    assert [r[4] for r in rows] == pytest.approx([80, 60, 60, 30])


def test_a_last_purchase_a_year_ago_is_not_yet_a_stop(spark):
    rows = activity.customer_survival(buys(spark, K1=["2024-06-30"], K2=["2024-06-29"])).collect()
    assert [tuple(r) for r in rows] == [(0, 2, 1, 1, 50.0)]


def test_survival_equals_a_plain_product(spark, odd_dir):
    sales = read_star(spark, odd_dir).sales
    lives = {}
    for r in sales.where("customer_id is not null").select("customer_id", "invoice_date").collect():
        lives.setdefault(r[0], []).append(r[1])
    ends = [((max(d).year - min(d).year) * 12 + max(d).month - min(d).month, (dt.date(2025, 6, 30) - max(d)).days > 365) for d in lives.values()]
    share, expected = 100.0, []
    for n in range(max(e[0] for e in ends) + 1):
        risk, stopped = sum(e[0] >= n for e in ends), ends.count((n, True))
        share *= 1 - stopped / risk
        expected.append((n, risk, stopped, ends.count((n, False)), pytest.approx(share)))
    assert [tuple(r) for r in activity.customer_survival(sales).collect()] == expected


def test_no_sales(spark):
    none = X.sales(spark, [])
    for report in (activity.rolling_active_customers, activity.next_order_due, activity.customer_survival):
        assert report(none).count() == 0
