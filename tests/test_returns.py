"""Matched returns against taking unit by unit from a list of purchases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from ledgerstar.plans.returns import match_returns
from ledgerstar.sources.tables import read_star
from tests import rows as X


def unit_by_unit(lines: list[tuple]) -> dict[tuple, int]:
    bought, returned, found = defaultdict(Counter), defaultdict(Counter), Counter()
    for customer, product, day, invoice, quantity in lines:
        (bought if quantity > 0 else returned)[customer, product][day, invoice] += abs(quantity)
    for item, documents in returned.items():
        units = [d for d in sorted(bought[item]) for _ in range(bought[item][d])] if item[0] else []
        for back in sorted(documents):
            for _ in range(documents[back]):
                fits = bool(units) and units[0][0] <= back[0]
                found[(*item, *back, *(units.pop(0) if fits else (None, None)))] += 1
    return dict(found)


def found_rows(df) -> dict[tuple, int]:
    rows = df.collect()
    for r in rows:
        assert r.days_to_return == (None if r.purchase_date is None else (r.return_date - r.purchase_date).days)
    found = {tuple(r)[:6]: r.units for r in rows}
    assert len(found) == len(rows)
    return found


def test_a_return_before_its_purchase_stays_unmatched(spark):
    lines = [X.line("b1", "2024-01-02", quantity=2), X.line("r1", "2024-01-01", quantity=-1), X.line("r2", "2024-01-05", quantity=-3),
             X.line("b2", "2024-01-05", quantity=4), X.line("r3", "2024-01-06", quantity=-9)]
    rows = match_returns(X.sales(spark, lines)).orderBy("return_invoice_id", "purchase_invoice_id").collect()
    assert [(r.return_invoice_id, r.purchase_invoice_id, r.units, r.days_to_return) for r in rows] == [
        ("r1", None, 1, None), ("r2", "b1", 2, 3), ("r2", "b2", 1, 0), ("r3", None, 6, None), ("r3", "b2", 3, 1)]


@pytest.mark.parametrize("seed", range(3))
def test_random_lines(spark, seed):
    rng = random.Random(seed)
    lines = [(rng.choice(["K1", "K2", None]), rng.choice("AB"), f"2024-01-{rng.randint(1, 9):02d}", f"RE{rng.randint(1, 4)}",
              rng.choice([-5, -2, -1, -1, 0, 1, 1, 2, 4])) for _ in range(120)]
    sales = X.sales(spark, [X.line(i, d, c, p, quantity=q) for c, p, d, i, q in lines])
    plain = [(r.customer_id, r.product_id, r.invoice_date, r.invoice_id, r.quantity) for r in sales.collect() if r.quantity]
    assert found_rows(match_returns(sales)) == unit_by_unit(plain)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_given_tables(spark, folder, request):
    sales = read_star(spark, request.getfixturevalue(folder)).sales
    lines = [tuple(r) for r in sales.where("quantity <> 0").select("customer_id", "product_id", "invoice_date", "invoice_id", "quantity").collect()]
    found = found_rows(match_returns(sales))
    assert found == unit_by_unit(lines) and any(k[4] for k in found)
