"""Dashboard views on a hand-made signal table: newest and oldest slices,
change and direction, latest state, recent history, display text.

Prices and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tick_signals import schemas
from tick_signals.functions import text, times
from tick_signals.operators import views
from tick_signals.plans import dashboard

START = dt.datetime(2024, 1, 1, 18, 0, 0, tzinfo=dt.timezone.utc)


def _table(spark, n=100, symbol="X/USDT"):
    rows = [(symbol, START + dt.timedelta(seconds=i), float(i), "HOLD") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, schemas.SIGNALS)


def _ntz(df, col):
    return df.select(F.col(col).cast("string").alias(col))


def test_newest_chart_slice(spark):
    chart = dashboard.chart_view(_table(spark), 60, "newest").orderBy("position").collect()
    assert len(chart) == 60
    first = chart[0]
    assert first.position == 1 and first.price == 41.0 and first.diff == 0.0 and first.status == "Tăng"
    assert str(first.timestamp) == "2024-01-02 01:00:41"
    assert [r.price for r in chart[-5:]] == [96.0, 97.0, 98.0, 99.0, 100.0]


def test_oldest_chart_slice(spark):
    chart = dashboard.chart_view(_table(spark), 60, "oldest").orderBy("position").collect()
    assert len(chart) == 60 and chart[0].price == 1.0 and chart[-1].price == 60.0
    assert str(chart[0].timestamp) == "2024-01-02 01:00:01"


def test_latest_and_recent(spark):
    card = dashboard.snapshot_view(_table(spark)).collect()[0]
    assert card.price == 100.0 and card.price_text == "$100.00" and card.action == "GIỮ VỊ THẾ"
    recent = dashboard.recent_view(_table(spark)).orderBy("rank").collect()
    assert [r.price for r in recent] == [100.0, 99.0, 98.0, 97.0, 96.0]
    oldest = dashboard.chart_view(_table(spark), 60, "oldest")
    latest_of_oldest = views.latest_per_symbol(oldest).collect()[0]
    assert latest_of_oldest.price == 60.0


def test_unknown_symbol_gives_no_rows(spark):
    panels = dashboard.dashboard_panels(_table(spark), "NONE/USDT")
    assert all(df.count() == 0 for df in panels.values())


def test_direction_falls_and_nan(spark):
    rows = [("Y", START + dt.timedelta(seconds=i), p, "BUY") for i, p in enumerate([5.0, 4.0, float("nan"), 6.0, 6.0])]
    chart = dashboard.chart_view(spark.createDataFrame(rows, schemas.SIGNALS)).orderBy("position").collect()
    assert [r.diff for r in chart] == [0.0, -1.0, 0.0, 0.0, 0.0]
    assert [r.status for r in chart] == ["Tăng", "Giảm", "Tăng", "Tăng", "Tăng"]


def test_price_text(spark):
    df = spark.createDataFrame([(43250.5,), (2.675,), (0.125,), (float("nan"),), (None,), (-1234.5,)], "p DOUBLE")
    got = [r.t for r in df.select(text.price_text(F.col("p")).alias("t")).collect()]
    assert got == ["$43,250.50", "$2.67", "$0.12", "$nan", None, "$-1,234.50"]


def test_clock_text_and_time_text(spark):
    df = spark.createDataFrame([(1704132000123,), (1704132000000,)], "ms BIGINT")
    local = times.local_time(times.event_time(F.col("ms")))
    got = [r.c for r in df.select(times.clock_text(local).alias("c")).collect()]
    assert got == ["01:00:00.123000", "01:00:00"]
    txt = [r.t for r in df.select(times.time_text(F.col("ms"), "+07:00").alias("t")).collect()]
    assert txt == ["2024-01-02 01:00:00", "2024-01-02 01:00:00"]


def test_advice_labels_are_exact(spark):
    df = spark.createDataFrame([("BUY",), ("SELL",), ("HOLD",), ("buy",), (None,)], "signal STRING")
    got = [(r.action, r.zone) for r in views.with_advice(df).collect()]
    assert got[0] == ("MUA VÀO", "Vùng quá bán (RSI < 30)")
    assert got[1] == ("BÁN RA", "Vùng quá mua (RSI > 70)")
    assert got[2] == got[3] == got[4] == ("GIỮ VỊ THẾ", "Thị trường đi ngang")


def test_followed_dashboard_shows_signals_stored_in_between(spark, tmp_path):
    def store(second, price):
        at = dt.datetime(2024, 1, 1, 0, 0, second, tzinfo=dt.timezone.utc)
        rows = spark.createDataFrame([("A/B", at, price, "HOLD")], schemas.SIGNALS)
        rows.write.mode("append").parquet(str(tmp_path / "market_signals.parquet"))

    seen = []

    def show(rows):
        seen.append([(r.price, r.latest_price, r.recent_rank) for r in rows])
        store(2, 20.0)

    store(1, 10.0)
    dashboard.follow_dashboard(spark, str(tmp_path), show, symbol="A/B", interval=0.0, refreshes=2)
    assert seen == [[(10.0, 10.0, 1)], [(10.0, 20.0, 2), (20.0, 20.0, 1)]]
