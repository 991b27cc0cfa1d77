"""Daily budgets against the same shares in exact fractions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest

from ledgerstar.plans.budget_days import daily_budget
from ledgerstar.plans.kpis import weekday_revenue
from ledgerstar.sources import schema as S
from ledgerstar.sources.tables import read_star
from tests import rows as X


def in_fractions(budget: list, averages: dict[int, float]) -> dict[tuple, Decimal]:
    totals, found = defaultdict(Decimal), {}
    for r in budget:
        if 1 <= r.month <= 12:
            totals[r.year, r.month, r.category, r.region] += r.budget_amount
    for (year, month, category, region), total in totals.items():
        days = [d for i in range(31) if (d := dt.date(year, month, 1) + dt.timedelta(i)).month == month]
        weights = [max(0, round((averages.get(d.weekday()) or 0) * 100)) for d in days]
        weights = weights if any(weights) else [1] * len(days)
        shares = [Fraction(int(total * 100)) * w / sum(weights) for w in weights]
        cents = [floor(s) for s in shares]
        for i in sorted(range(len(days)), key=lambda i: (cents[i] - shares[i], i))[:int(total * 100) - sum(cents)]:
            cents[i] += 1
        found |= {(d, category, region): Decimal(c) / 100 for d, c in zip(days, cents)}
    return found


def spread(budget, sales) -> dict[tuple, Decimal]:
    rows = daily_budget(budget, sales).collect()
    found = {tuple(r)[:3]: r.daily_budget for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_given_budgets(spark, folder, request):
    star = read_star(spark, request.getfixturevalue(folder))
    averages = {r.day_of_week: r.avg_daily_revenue for r in weekday_revenue(star.sales).collect()}
    assert spread(star.budget, star.sales) == in_fractions(star.budget.collect(), averages)


def test_odd_budgets(spark):
    amounts = [("0.05", 2, "A"), ("-0.05", 2, "B"), ("100.00", 2, "C"), ("-30.00", 2, "C"), ("9.99", 13, "D"), ("0.00", 2, "E"), ("9999999999999.99", 1, None)]
    budget = spark.createDataFrame([(2024, m, c, "AT", Decimal(a), None) for a, m, c in amounts], S.FACT_BUDGET)
    lines = [X.line("a", "2024-01-01", unit_price="3.00"), X.line("b", "2024-01-02", unit_price="1.00"), X.line("c", "2024-01-03", line_total="-7.00")]
    for sales, averages in ((X.sales(spark, lines), {0: 3.0, 1: 1.0, 2: -7.0}), (X.sales(spark, []), {}), (X.sales(spark, lines[2:]), {2: -7.0})):
        assert spread(budget, sales) == in_fractions(budget.collect(), averages)
