"""The rollup by period counts an invoice once at every level, without shuffling invoices for each level."""

from __future__ import annotations

import datetime as dt
import re

from ledgerstar.plans.revenue import revenue_rollup_by_period


def test_invoices_of_several_months_count_once_a_level(spark, capsys):
    days = [("RE1", (2024, 1, 5)), ("RE1", (2024, 2, 5)), ("RE1", (2025, 2, 5)), ("RE2", (2024, 1, 9)), ("RE2", (2024, 1, 9)), ("RE3", (2024, 5, 1))]
    lines = spark.createDataFrame([(i, dt.date(*d), 1) for i, d in days], "invoice_id string, invoice_date date, quantity int")
    found = revenue_rollup_by_period(lines.selectExpr("*", "cast(2 as decimal(18,2)) as line_total"))
    assert [tuple(r) for r in found.collect()] == [
        ("month", 2024, 1, 1, 6.0, 2, 3), ("month", 2024, 1, 2, 2.0, 1, 1), ("quarter", 2024, 1, None, 8.0, 2, 4),
        ("month", 2024, 2, 5, 2.0, 1, 1), ("quarter", 2024, 2, None, 2.0, 1, 1), ("year", 2024, None, None, 10.0, 3, 5),
        ("month", 2025, 1, 2, 2.0, 1, 1), ("quarter", 2025, 1, None, 2.0, 1, 1), ("year", 2025, None, None, 2.0, 1, 1),
        ("total", None, None, None, 12.0, 3, 6)]
    found.explain()
    shuffles = re.findall(r"hashpartitioning\(.*", capsys.readouterr().out)
    assert shuffles and not [s for s in shuffles if "grouping_id" in s and "invoice_id" in s]
