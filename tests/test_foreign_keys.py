"""Lines with unknown ids are counted per id before the ids are looked up."""

from __future__ import annotations

from ledgerstar.plans import quality
from tests import rows as X


def test_lines_are_counted_before_the_dimension_is_joined(spark, tmp_path):
    lines = X.sales(spark, [X.line(customer_id=c) for c in ("K1", "K1", "K9", "K9", "K9", None)])
    X.customers(spark, [("K1", "Kunde", "DE", "Enterprise", "Ulm")]).write.parquet(f"{tmp_path}/customers")
    customers = spark.read.parquet(f"{tmp_path}/customers")
    missing = quality.missing_keys(lines, "customer_id", customers, "customer_id")
    assert [tuple(r) for r in missing.collect()] == [("K9", 3)]
    plan = missing._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("count(1)")
