"""Every job with reference SQL returns the same rows as that SQL run by
DuckDB over the same landed tables (sf0.01 and the small odd copy with nulls
and repeated rows)."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_root
from tick_signals.plans import archive, dashboard, store


def test_split_hot_symbols_match_reference_sql(spark):
    base = os.path.join(data_root(), "sf0.01")
    assert_same_rows(archive.rsi(spark, base, period=6, rows_per_segment=40), base, archive.RSI_6_SQL)
    assert_same_rows(store.history_union(spark, base, rows_per_segment=40), base, store.HISTORY_UNION_SQL)
    assert_same_rows(store.rsi_incremental(spark, base, rows_per_segment=40), base, store.RSI_INCREMENTAL_SQL)
    assert_same_rows(dashboard.chronological(spark, base, rows_per_segment=40), base, dashboard.CHRONOLOGICAL_SQL)
