"""The cleaned customer dimension against a plain cleaning of the same rows."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from ledgerstar.plans.conform import conform_customers
from ledgerstar.sources.tables import read_star
from ledgerstar.sources.versioned import read_latest
from tests import rows as X

SEGMENTS = {s.lower(): s for s in ("Enterprise", "Mittelstand", "Kleinunternehmen", "Privatkunde")}


def plain(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Accepted and rejected rows of (id, name, company, city, country, region, segment, registered, limit)."""
    accepted, rejected = [], []
    for r in rows:
        texts = [None if t is None else unicodedata.normalize("NFC", t).strip(" ") or None for t in r[1:7]]
        texts[3] = texts[3] and texts[3].upper()
        texts[5] = texts[5] and SEGMENTS.get(texts[5].lower(), texts[5])
        fine = texts[0] and texts[3] in (None, "DE", "AT", "CH") and texts[5] in (None, *SEGMENTS.values())
        (accepted if fine else rejected).append((r[0], *texts, *r[7:]))
    key = lambda r: (r[4], r[3].lower().replace("ä", "ae").replace("ö", "oe").replace("ü", "ue").replace("ß", "ss"))
    spellings = Counter((key(r), r[3]) for r in accepted if r[3])
    common = {k: min((-n, city.encode(), city) for (other, city), n in spellings.items() if other == k)[2] for k, _ in spellings}
    return [(*r[:3], r[3] and common[key(r)], *r[4:]) for r in accepted], rejected


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_given_customers(spark, tmp_path, folder, request):
    customers = read_star(spark, request.getfixturevalue(folder)).customers
    dirs = [str(tmp_path / name) for name in ("accepted", "rejected", "again", "none")]
    found = conform_customers(customers, *dirs[:2])
    accepted, rejected = plain([tuple(r) for r in customers.collect()])
    quarantine = read_latest(spark, dirs[1])
    assert found.columns == customers.columns and in_order(found.collect()) == in_order(accepted)
    assert in_order(quarantine.drop("reason").collect()) == in_order(rejected)
    assert quarantine.where("reason is null").count() == 0 < len(rejected)
    assert in_order(conform_customers(found, *dirs[2:]).collect()) == in_order(accepted) and read_latest(spark, dirs[3]).count() == 0


def test_spellings_and_reasons(spark, tmp_path):
    # Made-up customers with deliberately damaged texts.
    rows = [("K1", " Jörg ", "de ", "privatkunde", "München"), ("K2", "B", "DE", None, "München"), ("K3", "C", "DE", "Enterprise", "MUENCHEN "),
            ("K4", "D", "AT", "Enterprise", "muenchen"), ("K5", "E", None, "Enterprise", "Ulm"), ("K6", "F", " ", "Enterprise", "ULM"),
            ("K7", "  ", "DE", "Enterprise", "Ulm"), ("K8", "H", "FR", "KMU", "Ulm"), ("K9", "I", "CH", "KMU", " ")]
    found = conform_customers(X.customers(spark, rows), str(tmp_path / "a"), str(tmp_path / "q"))
    assert sorted((r.customer_id, r.customer_name, r.country_code, r.segment, r.city) for r in found.collect()) == [
        ("K1", "Jörg", "DE", "Privatkunde", "München"), ("K2", "B", "DE", None, "München"), ("K3", "C", "DE", "Enterprise", "München"),
        ("K4", "D", "AT", "Enterprise", "muenchen"), ("K5", "E", None, "Enterprise", "ULM"), ("K6", "F", None, "Enterprise", "ULM")]
    assert {r.customer_id: r.reason for r in read_latest(spark, str(tmp_path / "q")).collect()} == {
        "K7": "missing_customer_name", "K8": "unknown_country_code", "K9": "unknown_segment"}
