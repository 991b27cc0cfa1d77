"""Every report with reference SQL equals that SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.oracle import compare_with_sql

MODULES = ("revenue", "customers", "activity", "products", "baskets", "regions", "kpis", "views", "quality", "feed", "jobs", "currency", "periods")


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"ledgerstar.plans.{mod_name}")
        for attr in dir(mod):
            if attr.startswith("run_") and hasattr(mod, attr[4:].upper() + "_SQL"):
                out.append((mod_name, attr[4:]))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_reference_sql(spark, module, name, folder):
    from tests.conftest import data_root
    star_dir = os.path.join(data_root(), folder)
    mod = importlib.import_module(f"ledgerstar.plans.{module}")
    df = getattr(mod, f"run_{name}")(spark, star_dir)
    compare_with_sql(df, getattr(mod, name.upper() + "_SQL"), star_dir)
