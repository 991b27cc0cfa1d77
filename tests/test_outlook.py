"""Purchase probabilities: only known lines count, and customers who keep buying score higher."""

from __future__ import annotations

import datetime as dt
import random

from ledgerstar.plans import outlook
from ledgerstar.sources.tables import read_sales
from tests import rows as X

CUT_OFF = outlook.CUT_OFF


def bought(customer: str, day: dt.date, recorded: dt.date | None = None) -> tuple:
    at = dt.datetime.combine(recorded or day, dt.time(12), dt.timezone.utc)
    return X.line(f"{customer}/{day}", day.isoformat(), customer, recorded_at=at)


def scores(df) -> dict:
    return {r.customer_id: (r.known_orders, round(r.probability, 6)) for r in df.collect()}


def test_regular_buyers_score_above_those_who_left(spark):
    rng = random.Random(1)
    start, lines = dt.date(2024, 1, 1), []
    for i in range(60):
        lasts = (CUT_OFF - start).days if i % 2 else rng.randint(20, 200)
        lines += [bought(f"K{i}", start + dt.timedelta(days=d)) for d in range(rng.randint(0, 15), lasts, 20)]
    late = [bought("K0", dt.date(2025, 3, 1), dt.date(2025, 4, 1)), bought("K2", dt.date(2025, 4, 1)), bought("new", dt.date(2025, 5, 1)),
            X.line("x", "2025-01-01", None)]
    found = scores(outlook.predict_next_quarter_buyers(X.sales(spark, lines)))
    assert found == scores(outlook.predict_next_quarter_buyers(X.sales(spark, lines + late)))
    assert len(found) == 60 and min(found[f"K{i}"][1] for i in range(1, 60, 2)) > max(found[f"K{i}"][1] for i in range(0, 60, 2))


def test_predictions_rank_buyers_as_well_as_their_orders_do(spark, sf001):
    sales = read_sales(spark, sf001)
    found = scores(outlook.predict_next_quarter_buyers(sales))
    later = sales.where("invoice_date between '2025-04-01' and '2025-06-30'").select("customer_id").distinct()
    buyers = {r[0] for r in later.collect()}

    def chance(place: int) -> float:
        """That a buyer scores above another customer; ties count half."""
        yes, no = ([v[place] for c, v in found.items() if (c in buyers) == side] for side in (True, False))
        return sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)

    assert chance(1) >= chance(0) - 0.01 and chance(1) > 0.65
    assert abs(sum(v[1] for v in found.values()) / len(found) - len(buyers & set(found)) / len(found)) < 0.15


def test_nothing_to_learn_from(spark):
    assert scores(outlook.predict_next_quarter_buyers(X.sales(spark, [bought("K1", CUT_OFF)]))) == {"K1": (1, 0.5)}
    assert outlook.predict_next_quarter_buyers(X.sales(spark, [])).count() == 0
