"""Approximate reports stay within their stated error, and the forecast equals a direct least-squares fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerstar.plans import kpis, revenue
from ledgerstar.sources.tables import read_star


def test_approx_active_customers_within_five_percent(spark, sf001):
    star = read_star(spark, sf001)
    approx = {r.month: r for r in kpis.approx_monthly_active_customers(star.sales).collect()}
    exact = (star.sales.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("customer_id").alias("c"), F.count_distinct("invoice_id").alias("o")).collect())
    for r in exact:
        assert abs(approx[r.month].active_customers_approx - r.c) <= 0.05 * r.c
        assert abs(approx[r.month].orders_approx - r.o) <= 0.05 * r.o


def test_forecast_matches_numpy_fit(spark, sf001):
    star = read_star(spark, sf001)
    out = revenue.revenue_forecast(star.sales, star.budget).collect()
    monthly = (star.sales.groupBy(F.year("invoice_date").alias("y"), F.month("invoice_date").alias("m"))
               .agg(F.sum("line_total").cast("double").alias("rev"), F.max("invoice_date").alias("last"))
               .toPandas().sort_values(["y", "m"]))
    monthly["idx"] = monthly.y * 12 + monthly.m - 1
    last = monthly.iloc[-1]
    complete = monthly if (last["last"].month != (last["last"] + np.timedelta64(1, "D")).month) else monthly.iloc[:-1]
    slope, intercept = np.polyfit(complete.idx.astype(float), complete.rev, 1)
    assert out, "budget months after the last sale exist in the data"
    first = out[0]
    assert abs(first.trend - (intercept + slope * (first.year * 12 + first.month - 1))) < 0.02
    assert first.year * 12 + first.month - 1 > monthly.idx.max()
