"""Reports against reference SQL and plain counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tick_signals.plans import reports


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, odd):
    return os.path.join(os.path.dirname(odd), request.param)


def test_turnover_matches_reference_sql(spark, base):
    assert assert_same_rows(reports.turnover_report(spark, base), base, reports.TURNOVER_REPORT_SQL, key=["level", "quote", "symbol", "day"]) > 0


def test_correlations_match_reference_sql(spark, base):
    assert assert_same_rows(reports.pair_correlation(spark, base), base, reports.PAIR_CORRELATION_SQL, rel=1e-6, key=["symbol_a", "symbol_b"]) > 0


def test_missing_symbols_and_times_are_told_from_subtotals(spark):
    # Made-up trades; one was landed twice.
    rows = [(1, "AB/X/Y", 2.0, 3.0, 0), (1, "AB/X/Y", 2.0, 3.0, 0), (2, None, 1.0, 1.0, 0), (3, "AUSDT", float("nan"), 1.0, None), (4, "AUSDT", 4.0, 1.0, 86400)]
    ticks = spark.createDataFrame(rows, "seq long, symbol string, price double, volume double, at long").selectExpr("*", "timestamp_seconds(at) AS timestamp")
    day = dt.date(1970, 1, 1)
    found = {tuple(r) for r in reports.turnover(ticks).collect()}
    assert {r for r in found if r[1] is None} == {("pair_day", None, None, day, 1, 1.0), ("pair", None, None, None, 1, 1.0), ("day", None, None, day, 1, 1.0), ("quote", None, None, None, 1, 1.0)}
    assert {r for r in found if r[1] == "USDT"} == {
        ("pair_day", "USDT", "AUSDT", None, 1, 0.0), ("pair_day", "USDT", "AUSDT", dt.date(1970, 1, 2), 1, 4.0), ("pair", "USDT", "AUSDT", None, 2, 4.0),
        ("day", "USDT", None, None, 1, 0.0), ("day", "USDT", None, dt.date(1970, 1, 2), 1, 4.0), ("quote", "USDT", None, None, 2, 4.0),
    }
    assert ("quote", "Y", None, None, 1, 6.0) in found


def test_users_of_every_range_are_within_five_percent(spark, base):
    days = defaultdict(lambda: defaultdict(set))
    for r in spark.read.parquet(f"{base}/events.parquet").select("event_type", "ts", "user_id").collect():
        if r.ts is not None and r.user_id is not None:
            days[r.event_type][r.ts.date()].add(r.user_id)
    want = {}
    for kind, users in days.items():
        for first in users:
            want |= {(kind, first, last): len(set().union(*(users[d] for d in users if first <= d <= last))) for last in users if last >= first}
    found = {(r.event_type, r.from_day, r.to_day): r.users for r in reports.active_users(spark, base).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_large_counts_keep_the_bound_and_nobody_counts_twice(spark):
    # Made-up users: each day has 60,000, half of them those of the day before.
    events = spark.range(300_000).selectExpr("'view' AS event_type", "id % 60000 + 30000 * floor(id / 60000) AS user_id", "timestamp_ntz '2024-01-01 23:59:59' + make_dt_interval(int(id / 60000)) AS ts")
    daily = reports.daily_users(events)
    for days in range(1, 6):
        (row,) = reports.users_between(daily, dt.date(2024, 1, 1), dt.date(2024, 1, days)).collect()
        assert abs(row.users / (30_000 + 30_000 * days) - 1) < 0.03


def _joined_rows(plan) -> int:
    """Rows that came out of the joins of a plan that has run."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _joined_rows(plan.executedPlan())
    if "QueryStage" in name:
        return _joined_rows(plan.plan())
    own = plan.metrics().apply("numOutputRows").value() if "Join" in name else 0
    return own + sum(_joined_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_correlations_make_no_row_per_pair_and_hour(spark):
    # Made-up prices: 150 symbols over 30 hours; one of them never moves.
    ticks = spark.range(150 * 30).selectExpr(
        "id AS seq", "concat('S', id % 150) AS symbol", "timestamp_seconds(3600 * (id DIV 150)) AS timestamp",
        "CASE WHEN id % 150 = 7 THEN 5D ELSE exp(sin(id * id % 1009)) END AS price",
    )
    found = reports.correlations(ticks)
    rows = found.collect()
    assert 0 < _joined_rows(found._jdf.queryExecution().executedPlan()) < len(rows)
    prices = {(r.symbol, r.timestamp): r.price for r in ticks.collect()}
    times = sorted({at for _, at in prices})
    changes = {f"S{i}": np.diff(np.log([prices[f"S{i}", at] for at in times])) for i in range(150)}
    assert len({(r.symbol_a, r.symbol_b) for r in rows}) == len(rows) == 150 * 149 // 2
    for r in rows:
        assert r.symbol_a < r.symbol_b and r.hours == 29
        if "S7" in (r.symbol_a, r.symbol_b):
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(changes[r.symbol_a], changes[r.symbol_b])[0, 1], abs=1e-9)
