"""Shuffles of the sales lines grow in number of parts, not in rows per task."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerstar import session
from ledgerstar.sources.tables import read_star


def test_reading_more_lines_gives_more_and_not_larger_tasks(spark, sf0001, monkeypatch):
    name = "spark.sql.shuffle.partitions"
    before, adaptive = spark.conf.get(name), spark.conf.get("spark.sql.adaptive.enabled")
    monkeypatch.setattr(session, "LINES_PER_TASK", 100)
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        sales = read_star(spark, sf0001).sales
        lines = sales.count()
        invoices = sales.groupBy("invoice_id").count().groupBy(F.spark_partition_id()).agg(F.sum("count").alias("lines")).collect()
        assert max(r["lines"] for r in invoices) < 250 < lines / int(before)
        session.size_shuffles(spark, 1)
        assert int(spark.conf.get(name)) == -(-lines // 100)
    finally:
        spark.conf.set(name, before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_adaptive_execution_does_not_put_many_lines_back_into_one_task(spark):
    names = "spark.sql.shuffle.partitions", session.LEAST_PARTS
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        session.size_shuffles(spark, 5_000_000)
        per_task = (spark.range(5_000_000).select(F.col("id").cast("string")).repartition("id")
                    .groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("lines")))
        assert max(r["lines"] for r in per_task.collect()) < 2 * session.LINES_PER_TASK
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
