"""The filter audit against applying the filters one after another in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from ledgerstar.llm import filter_audit

DOCS = "doc_id bigint, text string, lang string, mask string"
LABELS = "doc_id bigint, quality int, toxic int, part string"


def plain_audit(docs: list[tuple], labels: list[tuple]) -> dict[tuple, tuple]:
    seen, judged = set(), []
    for doc_id, text, lang, *_ in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  bool(re.search("[#$%&*|]", text)), text in seen]
        seen.add(text)
        marks = [any(row[0] == doc_id is not None and row[i] == 1 for row in labels) for i in (1, 2)]
        judged.append((lang or "", {f for f, failed in zip("ABCDE", checks) if failed}, *marks))
    found = {}
    for part in {j[0] for j in judged}:
        own, total = [j for j in judged if j[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [j for j in left if f in j[1]]
                left = [j for j in left if f not in j[1]]
                total[f] += len(gone)
                found[part, "".join(order), step] = (len(left), len(gone), sum(f in j[1] for j in own) - len(gone),
                                                     sum(j[1] == {f} for j in own), sum(j[2] for j in gone), sum(j[3] for j in gone))
        for key in [k for k in found if k[0] == part]:
            found[key] += (total[key[1][key[2] - 1]],)
    return found


def test_every_order_equals_applying_the_filters_in_turn(spark):
    rng = random.Random(1)
    make = lambda: " ".join(rng.choices(["a", "b", "C", "LONG", "x#", "é"] + [f"w{i}" for i in range(rng.choice([5, 400]))], k=rng.choice([0, 3, 99, 100, 130])))
    texts = [None, "", "\x0b", "😀" * 3000, *(make() for _ in range(40))]
    docs = [(i, rng.choice(texts), rng.choice([None, "", "de", "en"]), "kept") for i in range(150)]
    docs += [docs[7], (None, "no id", "de", ""), (None, texts[-1], "en", None)]  # a repeated row and rows without an id
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "x") for i in [None, *range(0, 160, 2), 8, 8]]
    masks = filter_audit.failed_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    rows = filter_audit.audit_orders(masks, filter_audit.FILTERS).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == plain_audit(docs, labels) and len(rows) == 3 * 600


def test_no_documents_make_no_parts(spark):
    masks = filter_audit.failed_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.audit_orders(masks, filter_audit.FILTERS).count() == 0


@pytest.mark.parametrize("filters", [1, 2, 4])
def test_runs_cover_each_order_once_per_failing_mask(filters):
    orders = list(permutations(range(filters)))
    steps = {}
    for mask, step, first, last in filter_audit.removal_runs(filters):
        for rank in range(first, last):
            assert steps.setdefault((mask, rank), step) == step
    assert steps == {(m, r): 1 + next(i for i, f in enumerate(o) if m >> f & 1) for r, o in enumerate(orders) for m in range(1, 1 << filters)}
