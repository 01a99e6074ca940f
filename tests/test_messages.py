"""Tick messages: decoding and rejects against a plain-Python reading of the
same bytes, plus hand-made messages (made up for the tests)."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest

from tests.conftest import data_root
from tick_signals.operators import messages
from tick_signals.plans import messages as plans


def _python_decode(value: bytes):
    """Reference decoding: strict UTF-8, JSON object, typed fields."""
    try:
        text = value.decode("utf-8")
        doc = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None

    def number(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    ts = doc.get("timestamp")
    return {
        "symbol": doc.get("symbol") if isinstance(doc.get("symbol"), str) else None,
        "price": number(doc.get("price")),
        "volume": number(doc.get("volume")),
        "timestamp": ts if isinstance(ts, int) and not isinstance(ts, bool) else None,
        "time_str": doc.get("time_str") if isinstance(doc.get("time_str"), str) else None,
    }


def _python_reason(decoded):
    if decoded is None:
        return "bad_message"
    if decoded["symbol"] is None:
        return "bad_symbol"
    if decoded["timestamp"] is None:
        return "bad_timestamp"
    if decoded["price"] is not None and math.isinf(decoded["price"]):
        return "bad_price"
    return None


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_and_rejects_match_python(spark, folder):
    base = os.path.join(data_root(), folder)
    raw = duckdb.sql(f"SELECT DISTINCT seq, value FROM '{base}/tick_messages.parquet'").fetchall()
    expected = {seq: _python_decode(bytes(v)) for seq, v in raw}
    reasons = {r.seq: r.reason for r in plans.tick_rejects(spark, base).collect()}
    assert reasons == {seq: _python_reason(d) for seq, d in expected.items()}
    decoded = plans.tick_decode(spark, base).selectExpr(
        "seq", "symbol", "price", "volume", "unix_millis(timestamp) AS timestamp", "time_str"
    )
    for r in decoded.collect():
        want = expected[r.seq]
        if want is None:
            assert all(getattr(r, c) is None for c in ("symbol", "price", "volume", "timestamp", "time_str"))
            continue
        for k, v in want.items():
            assert _same(getattr(r, k), v), (r.seq, k, getattr(r, k), v)


def test_hand_made_messages(spark):
    rows = [
        (1, bytearray(b'{"symbol":"A","price":2,"timestamp":1,"x":1}')),
        (2, bytearray(b'{"symbol":"A","price":"1.5","timestamp":1}')),
        (3, bytearray(b'{"price":1.0,"timestamp":1}')),
        (4, bytearray(b"bad")),
        (5, bytearray(b'{"symbol":"A","price":Infinity,"timestamp":2}')),
        (6, bytearray(b'{"symbol":"A\xff","price":1.0,"timestamp":2}')),
        (7, bytearray(b'{"symbol":"A","price":NaN,"timestamp":3}')),
    ]
    df = spark.createDataFrame(rows, "seq BIGINT, value BINARY")
    out = {r.seq: r for r in messages.classify_messages(df).collect()}
    assert out[1].price == 2.0 and out[1].volume is None and out[1].time_str is None and out[1].reason is None
    assert out[2].price is None and out[2].reason is None
    assert out[3].symbol is None and out[3].reason == "bad_symbol"
    assert out[4].reason == "bad_message"
    assert out[5].reason == "bad_price"
    assert out[6].reason == "bad_message"
    assert math.isnan(out[7].price) and out[7].reason is None


def test_fields_keep_their_json_types(spark):
    bodies = [
        '{"symbol":123,"price":"NaN","volume":"Infinity","timestamp":"5","time_str":{"a":1}}',
        '{"symbol":"A","price":true,"volume":-Infinity,"timestamp":1.0,"time_str":"x"}',
        '{"symbol":"A","timestamp":99999999999999999999}',
        "{'symbol':'A','timestamp':1}",
        '{"symbol":"A","timestamp":1} trailing',
        '{"symbol":"A"},{"symbol":"B"}',
        ' {"symbol":"A","timestamp":1}\n',
        "{}",
        "null",
        "",
    ]
    df = spark.createDataFrame([(i, bytearray(b.encode())) for i, b in enumerate(bodies)], "seq BIGINT, value BINARY")
    out = {
        r.seq: (r.is_message, r.symbol, r.price, r.volume, r.timestamp, r.time_str)
        for r in messages.parse_messages(df).collect()
    }
    nothing = (None,) * 5
    assert out[0] == (True, *nothing)
    assert out[1] == (True, "A", None, -math.inf, None, "x")
    assert out[2] == (True, "A", None, None, None, None)
    assert out[6] == (True, "A", None, None, 1, None)
    assert out[7] == (True, *nothing)
    assert all(out[i] == (False, *nothing) for i in (3, 4, 5, 8, 9))
