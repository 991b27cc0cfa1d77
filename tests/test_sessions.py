"""Buying sessions of a stream that stops and starts again against grouping all lines at once."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerstar.sources.tables import read_star
from ledgerstar.streaming import sessions
from tests import rows as X


def plain_sessions(lines: list) -> dict[tuple, tuple]:
    days = defaultdict(lambda: defaultdict(list))
    for r in lines:
        if r.customer_id and (r.recorded_at.date() - r.invoice_date).days <= 7:
            days[r.customer_id][r.invoice_date].append(r)
    found = {}
    for customer, by_day in days.items():
        runs = []
        for day in sorted(by_day):
            if not runs or (day - runs[-1][-1]).days > 7:
                runs.append([])
            runs[-1].append(day)
        for run in runs:
            own = [r for day in run for r in by_day[day]]
            found[customer, run[0]] = (run[-1], len({r.invoice_id for r in own}), len(own), pytest.approx(float(sum(r.line_total for r in own))))
    return found


def run_in_parts(spark, parts: list, folder) -> None:
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(folder / "landing"))
        sessions.start_buying_sessions(spark, str(folder / "landing"), str(folder / "state")).awaitTermination()


def assert_sessions(spark, lines: list, state: str) -> None:
    rows = sessions.buying_session_table(spark, state).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == plain_sessions(lines) and len({tuple(r)[:2] for r in rows}) == len(rows)
    late = [r for r in lines if r.customer_id and (r.recorded_at.date() - r.invoice_date).days > 7]
    assert sorted(map(repr, sessions.late_line_table(spark, state).collect())) == sorted(map(repr, late))


@pytest.mark.parametrize("ordered", [True, False])
def test_later_lines_extend_and_join_sessions(spark, tmp_path, ordered):
    rng = random.Random(1)
    lines = []
    for i in range(160):
        day = dt.date(2024, 1, 25) + dt.timedelta(rng.randrange(90))
        booked = dt.datetime.combine(day, dt.time(23, 59)) + dt.timedelta(rng.choice([0, 0, 1, 7, 8, 30]))
        # Some invoices have lines on several days.
        lines.append(X.line(f"RE{rng.randrange(90)}", day.isoformat(), rng.choice(["K1", "K2", "K3", "K4", None]), recorded_at=booked))
    lines = sorted(lines, key=lambda r: r[-1]) if ordered else lines
    run_in_parts(spark, [X.sales(spark, lines[i:i + 40]) for i in range(0, 160, 40)] + [X.sales(spark, [])], tmp_path)
    assert_sessions(spark, X.sales(spark, lines).collect(), str(tmp_path / "state"))


def test_given_sales(spark, tmp_path, odd_dir):
    sales = read_star(spark, odd_dir).sales.where("customer_id < 'K000000300' or customer_id is null")
    half = sales.approxQuantile("date_key", [0.5], 0.01)[0]
    early = f"coalesce(year(recorded_at) * 10000 + month(recorded_at) * 100 + day(recorded_at), 0) <= {half}"
    run_in_parts(spark, [sales.where(early), sales.where(f"not ({early})")], tmp_path)
    assert_sessions(spark, sales.collect(), str(tmp_path / "state"))


def test_visits_of_a_large_account_are_spread_over_tasks(spark):
    day = dt.date(2024, 1, 1)
    visits = spark.createDataFrame([("K1", day + dt.timedelta(i % 50), f"RE{i}", 1, None) for i in range(300)]
                                   + [("K2", day, "RE1", 1, None), ("K2", day + dt.timedelta(9), "RE2", 1, None), ("K3", day, "RE3", 1, None)], sessions.VISITS)
    since = spark.createDataFrame([("K1", day + dt.timedelta(10)), ("K2", day + dt.timedelta(9))], "customer_id string, _since date")
    before = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        rows = sessions.visits_since(visits, since, hot_visits=100).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r["invoice_id"] for r in rows if r["customer_id"] == "K1") == sorted(f"RE{i}" for i in range(300) if i % 50 >= 10)
    assert [r["invoice_id"] for r in rows if r["customer_id"] != "K1"] == ["RE2"]
    assert len({r["task"] for r in rows if r["customer_id"] == "K1"}) > 1
