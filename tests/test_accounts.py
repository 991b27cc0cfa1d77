"""Master accounts against comparing every account with every other."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import pytest

from ledgerstar.operators.links import connected_sets
from ledgerstar.plans.accounts import merge_duplicate_customers
from ledgerstar.sources import schema as S
from ledgerstar.sources.tables import read_star
from ledgerstar.sources.versioned import read_latest
from tests import rows as X


def compared(text: str | None) -> str:
    text = unicodedata.normalize("NFC", text or "").lower()
    for letter, written in (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss")):
        text = text.replace(letter, written)
    return " ".join(text.split())


def within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:]


def plain_masters(customers: list) -> dict[str, tuple[str, int]]:
    keys = [(r.customer_id, r.registration_date, compared(r.city), compared(r.country_code), compared(r.company_name)) for r in customers]
    group = {k[0]: {k[0]} for k in keys}
    by_place: dict[tuple, list] = {}
    for k in keys:
        if all(k[2:]):
            by_place.setdefault((k[2], k[3], k[4].split()[-1]), []).append(k)
    for same in by_place.values():
        stems = [k[4][:len(k[4]) - len(k[4].split()[-1])] for k in same]
        for i, a in enumerate(same):
            for j in range(i):
                if group[a[0]] is not group[same[j][0]] and within_one_edit(stems[i], stems[j]):
                    merged = group[a[0]] | group[same[j][0]]
                    for member in merged:
                        group[member] = merged
    dates = {k[0]: (k[1] is None, k[1] or dt.date.min, k[0]) for k in keys}
    return {c: (min(members, key=dates.get), len(members)) for c, members in group.items()}


def assert_masters(spark, customers, sales, folder: str) -> dict[str, tuple[str, int]]:
    rows = merge_duplicate_customers(customers, sales, folder).collect()
    found = {r.customer_id: (r.master_id, r.accounts) for r in rows}
    assert found == plain_masters(customers.collect()) and len(found) == len(rows)
    moved = lambda r: repr((found.get(r.customer_id, (r.customer_id,))[0], *[r[c] for c in sales.columns if c != "customer_id"]))
    stored = read_latest(spark, folder)
    assert sorted(map(moved, sales.collect())) == sorted(repr((r.customer_id, *[r[c] for c in sales.columns if c != "customer_id"])) for r in stored.collect())
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_given_customers(spark, tmp_path, folder, request):
    star = read_star(spark, request.getfixturevalue(folder))
    assert_masters(spark, star.customers, star.sales, str(tmp_path / "sales"))


def test_chains_of_spellings_share_one_master(spark, tmp_path):
    # Made-up companies.
    names = ["Müller GmbH", "Mueler GmbH", "MUELER  GmbH ", "Muelr GmbH", "Mueller AG", "Meier GmbH", None, " ", "GmbH", "A GmbH", "Mueller GmbH"]
    dates = [3, 2, None, 5, 1, 1, 1, 1, 1, 1, 1]
    rows = [(f"K{i:02d}", "N", n, "Ulm" if i < 10 else "Bonn", "DE", "Nord", None, d and dt.date(2024, 1, d), 1.0) for i, (n, d) in enumerate(zip(names, dates))]
    lines = [X.line(f"RE{i}", customer_id=c) for i, c in enumerate(["K00", "K03", "K05", "gone", None])]
    found = assert_masters(spark, spark.createDataFrame(rows, S.DIM_CUSTOMER), X.sales(spark, lines), str(tmp_path / "sales"))
    assert {c: m for c, (m, n) in found.items() if n > 1} == dict.fromkeys(["K00", "K01", "K02", "K03"], "K01")


def test_connected_sets_of_random_links(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 130)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    names = {n: n for link in links for n in link}
    for _ in names:
        for a, b in links:
            names[a] = names[b] = min(names[a], names[b])
    found = connected_sets(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r["first"] for r in found} == names and len(found) == len(names)
