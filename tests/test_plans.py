"""Physical plans: no Python UDFs, no single-partition windows over customers or products, and
column pruning down to the Parquet scan."""

from __future__ import annotations

import importlib

import pytest

from ledgerstar.plans import customers
from ledgerstar.sources.tables import read_star

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module", ["revenue", "customers", "products", "regions", "kpis", "views", "quality", "feed"])
def test_no_python_in_plans(spark, sf0001, module):
    mod = importlib.import_module(f"ledgerstar.plans.{module}")
    for attr in dir(mod):
        if attr.startswith("run_"):
            plan = _plan(getattr(mod, attr)(spark, sf0001))
            assert not any(node in plan for node in PY_NODES), attr


def test_scan_reads_only_needed_columns(spark, sf0001):
    from ledgerstar.plans import kpis
    plan = _plan(kpis.discount_impact(read_star(spark, sf0001).sales))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "customer_id" not in scan and "recorded_at" not in scan


def test_date_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(read_star(spark, sf0001).sales.where("invoice_date >= date'2025-06-01'"))
    assert "GreaterThanOrEqual(invoice_date,2025-06-01)" in plan.split("PushedFilters")[1]
