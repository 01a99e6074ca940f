"""Physical plan checks: one shuffle for RSI, no Python in batch scoring,
filters and columns pushed to the scan, top-N cut before the shuffle."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tick_signals.operators import indicators, signals, views
from tick_signals.plans import archive
from tick_signals.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rsi_is_one_shuffle_and_no_python(spark):
    base = os.path.join(data_root(), "sf0.01")
    df = archive.rsi(spark, base, period=6, rows_per_segment=None)
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<seq:bigint,symbol:string,price:double,timestamp:timestamp>" in plan


def test_split_symbols_are_read_from_their_checkpoint(spark):
    base = os.path.join(data_root(), "sf0.01")
    scored = _plan(archive.rsi(spark, base, period=6, rows_per_segment=500))
    assert "Scan ExistingRDD" in scored and scored.count("FileScan parquet") == 1
    numbered = _plan(views.chronological(read_table(spark, base, "market_signals"), rows_per_segment=200))
    assert "Scan ExistingRDD" in numbered and numbered.count("FileScan parquet") == 1


def test_symbol_filter_reaches_the_scan(spark):
    base = os.path.join(data_root(), "sf0.01")
    ticks = signals.clean_ticks(read_table(spark, base, "trade_ticks"))
    scored = indicators.with_rsi(ticks, period=6, rows_per_segment=None).where(F.col("symbol") == "KVRN/USDT")
    plan = _plan(scored)
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(timestamp), EqualTo(symbol,KVRN/USDT)]" in plan


def test_top_n_is_limited_before_the_shuffle(spark):
    base = os.path.join(data_root(), "sf0.01")
    df = views.newest_n(read_table(spark, base, "market_signals"), 30)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


def test_latest_per_symbol_aggregates_partially(spark):
    base = os.path.join(data_root(), "sf0.01")
    plan = _plan(views.latest_per_symbol(read_table(spark, base, "market_signals")))
    assert "partial_max_by" in plan
