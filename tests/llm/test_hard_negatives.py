"""Hard negatives against sorting all scores, with odd vectors among the rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, id string"


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and abs(x) < 1 << 20 for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    found = set()
    for anchor in (i for i in usable if i % 10 == 0):
        ranked = sorted((-score(anchor, i), i) for i in usable if i != anchor)
        for p, positive in [r for r in ranked if usable[r[1]][0] == usable[anchor][0]][:5]:
            fits = [r for r in ranked if usable[r[1]][0] != usable[anchor][0] and -80 * p <= -100 * r[0] <= -100 * p][:5]
            found |= {(anchor, positive, k, i, -p, -s) for k, (s, i) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("size, spread", [(64, 0.1), (5, 3.0), (12, 9e5)])
def test_negatives_equal_sorting_all_scores(spark, monkeypatch, size, spread):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 7)
    rng = np.random.default_rng(size)
    centre = rng.uniform(-spread, spread, size)
    rows = [(i, np.clip(centre * rng.uniform(0.3, 1) + rng.normal(0, spread / 9, size), -1e6, 1e6).tolist(), int(rng.integers(3)), "x") for i in range(200)]
    rows += [(200 + i, rows[40][1], i % 2, None) for i in range(50)]  # one vector many times
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] * size, [2.0 ** 20] * size, [0.0] * size, centre.tolist()[:3]]
    rows += [(300 + 5 * i, v, 1, "odd") for i, v in enumerate(odd)] + [(400, rows[0][1], None, "x")]
    table = spark.createDataFrame([*rows, rows[30], (None, rows[0][1], 1, "x")], SCHEMA)  # a repeated row and one without an id
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found} == plain_negatives(rows)
    assert len(found) > 100


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_planes_hold_the_numbers():
    values = np.random.default_rng(1).integers(-300, 300, (50, 16))
    planes = hard_negatives.pack_planes(values, 10)
    assert (hard_negatives.unpack_planes(planes) == values).all()
    assert (hard_negatives.scores(values[:7], planes) == values @ values[:7].T).all()
