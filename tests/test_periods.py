"""Group revenue in euros and accounting periods on cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerstar.plans import currency, periods
from tests import rows as X

UTC = dt.timezone.utc


def group(spark, own=(), branch=(), rates=()):
    quotes = [(dt.date.fromisoformat(day), code, Decimal(rate)) for day, code, rate in rates]
    return currency.group_lines(X.sales(spark, list(own)), X.sales(spark, list(branch)).drop("date_key"),
                                spark.createDataFrame(quotes, "rate_date date, currency string, rate_to_eur decimal(18,6)"))


def test_branch_lines_convert_at_the_latest_rate(spark):
    sold = lambda day, code: X.line(day, day, line_total="100.00", currency=code)
    lines = group(spark, own=[X.line(line_total="7.00", currency=None), X.line(line_total="1.00", currency="CHF")],
                  branch=[sold("2024-01-02", "CHF"), sold("2024-01-05", "CHF"), sold("2024-01-08", "CHF"), sold("2024-03-01", "CHF"),
                          sold("2024-01-08", "chf"), sold("2024-01-08", "EUR"), sold("2024-02-01", "CZK")],
                  rates=[("2024-01-04", "CHF", "1.05"), ("2024-01-08", "CHF", "1.100001"), ("2024-01-08", "CHF", "1.100001")])
    assert [tuple(r) for r in currency.revenue_in_reporting_currency(lines).collect()] == [
        ("2024-01", 8.0, 315.0001, 323.0001, 2), ("2024-02", 0.0, 0.0, 0.0, 1), ("2024-03", 0.0, 110.0001, 110.0001, 0)]
    assert sorted((r.invoice_date.isoformat(), r.currency) for r in currency.unconverted_lines(lines).collect()) == [
        ("2024-01-02", "CHF"), ("2024-01-08", "chf"), ("2024-02-01", "CZK")]


def booked(day: str, at: str, total: str) -> tuple:
    return X.line(f"{day}/{at}", day, line_total=total, recorded_at=dt.datetime.fromisoformat(at).replace(tzinfo=UTC))


def test_late_lines_go_to_the_earliest_open_month(spark, tmp_path):
    lines = group(spark, own=[booked("2024-01-31", "2024-02-07T23:59:59", "1.00"), booked("2024-01-31", "2024-02-08T00:00:00", "2.00"),
                              booked("2023-12-01", "2024-02-07T10:00:00", "4.00"), booked("2024-02-20", "2024-02-01T00:00:00", "8.00"),
                              booked("2023-12-31", "2024-01-08T00:00:00", "-16.00")])
    found = periods.period_totals(periods.post_lines(lines, str(tmp_path / "ledger"))).collect()
    assert [tuple(r) for r in found] == [("2024-01", 3, 1.0, -12.0, -11.0), ("2024-02", 2, 8.0, 2.0, 10.0)]


def test_closed_periods_stay_as_they_are(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = [booked("2024-01-10", "2024-01-10T08:00:00", "1.00"), booked("2024-02-10", "2024-02-10T08:00:00", "2.00")]
    later = [booked("2024-01-11", "2024-03-01T08:00:00", "4.00"), booked("2024-03-02", "2024-03-02T08:00:00", "8.00")]
    until = dt.datetime(2024, 3, 1, tzinfo=UTC)
    assert periods.post_lines(group(spark, first + later), ledger, recorded_before=until).count() == 2
    changed = [booked("2024-01-10", "2024-01-10T08:00:00", "99.00"), *first[1:], *later]
    for _ in range(2):  # a repeated run adds nothing
        found = periods.period_totals(periods.post_lines(group(spark, changed), ledger)).collect()
        assert [tuple(r) for r in found] == [("2024-01", 1, 1.0, 0.0, 1.0), ("2024-02", 2, 2.0, 4.0, 6.0), ("2024-03", 1, 8.0, 0.0, 8.0)]


def test_no_lines(spark, tmp_path):
    none = group(spark)
    assert currency.revenue_in_reporting_currency(none).count() == 0
    assert periods.period_totals(periods.post_lines(none, str(tmp_path / "ledger"))).count() == 0
    assert periods.post_lines(group(spark, [X.line()]), str(tmp_path / "ledger")).count() == 1
