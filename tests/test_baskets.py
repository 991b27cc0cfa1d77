"""Bundles and sequences on small sales against plain counts and cases worked out by hand."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerstar.plans.baskets import product_bundles, purchase_sequences
from tests import rows as X


@pytest.mark.parametrize("seed", range(2))
def test_bundles_of_any_size_equal_a_plain_count(spark, seed):
    rng = random.Random(seed)
    baskets = [rng.sample("ABCDEFGH", rng.choice([1, 2, 5, 7])) for _ in range(25)]
    lines = [X.line(f"RE{i}", product_id=p, quantity=rng.choice([1, -1])) for i, b in enumerate(baskets) for p in [*b, b[0]]]
    support = Counter(c for b in baskets for n in range(1, 9) for c in combinations(sorted(b), n))
    expected = {}
    for items, n in support.items():
        for then in items if n >= 5 and len(items) > 1 else ():
            others = tuple(i for i in items if i != then)
            expected[",".join(others), then] = (len(items), n, pytest.approx(n / support[others]),
                                                pytest.approx(n / support[others] * len(baskets) / support[then,]))
    rows = product_bundles(X.sales(spark, lines)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)
    assert max(r.products for r in rows) >= 4


def test_sequences_take_the_earliest_purchase_that_follows(spark):
    catalogue = X.products(spark, [("A1", "a", "Cat", 1), ("B1", "b", "Cat", 1), ("N1", "n", "Cat", 1)])
    catalogue = catalogue.selectExpr("* except (subcategory)", "nullif(left(product_id, 1), 'N') as subcategory")
    days = {"A1": ["2024-01-01", "2024-01-11", "2024-04-10"], "B1": ["2024-01-11", "2024-01-21", "2024-04-10"], "N1": ["2024-01-02"]}
    lines = [X.line(f"{p}{d}", d, product_id=p) for p, dates in days.items() for d in dates]
    lines += [lines[0], X.line("r", "2024-01-02", product_id="B1", quantity=-1), X.line("n", "2024-01-03", None, "B1"), X.line("k", "2024-01-03", "K2", "A1")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in purchase_sequences(X.sales(spark, lines), catalogue).collect()}
    # A on 1 and 11 January, 10 April (K1) and 3 January (K2); from 11 January it is 90 days to 10 April.
    assert found == {("A", "A"): (4, 2, 50.0, 50.0), ("A", "B"): (4, 2, 50.0, 10.0), ("B", "A"): (3, 2, pytest.approx(200 / 3), 85.0),
                     ("B", "B"): (3, 2, pytest.approx(200 / 3), 45.0)}


def test_no_sales(spark):
    none = X.sales(spark, [])
    assert product_bundles(none).count() == purchase_sequences(none, X.products(spark, [])).count() == 0
