"""Raw trade frames: validation reasons, normalisation, aliases, encoding.

Frame texts below are made up for the tests.
"""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest
from tick_signals.operators import frames as fr

FRAMES = [
    (1, '{"stream":"btcusdt@trade","data":{"s":"BTCUSDT","p":"43250.50","q":"0.010","T":1704067200123}}'),
    (2, '{"data":{"s":"SOLUSDT","p":101.5,"q":2,"T":1704067201000}}'),
    (3, '{"data":{"s":"ETHUSDT","p":"2300","q":"1","T":1704067202000,"t":7}}'),
    (4, '{"data":{"s":"BNBUSDT","p":"nan","q":"1","T":1704067207000}}'),
    (5, '{"data":{"s":"BNBUSDT","p":"abc","q":"1","T":1704067203000}}'),
    (6, '{"data":{"s":"BNBUSDT","p":"310","T":1704067204000}}'),
    (7, '{"data":{"s":"BNBUSDT","p":"310","q":"1","T":"1704067205000"}}'),
    (8, '{"data":{"s":null,"p":"1","q":"1","T":1704067206000}}'),
    (9, '{"result":null,"id":1}'),
    (10, "not json"),
    (11, '{"stream":"btcusdt@depth","data":{"s":"BTCUSDT","b":[]}}'),
    (12, '{"data":{"s":"BNBUSDT","p":" -Infinity ","q":"1","T":1704067208000}}'),
    (13, '{"data":{"s":"BNBUSDT","p":"1,2","q":"1","T":1704067209000}}'),
    (14, '{"data":{"s":"BNBUSDT","p":"0.026130","q":"23410905.00000000","T":1704067210000}}'),
]
ALIASES = [("BTCUSDT", "BTC/USDT"), ("ETHUSDT", "ETH/USDT"), ("BNBUSDT", "BNB/USDT")]
EXPECTED_REASONS = {
    1: None, 2: None, 3: None, 4: None, 5: "bad_price", 6: "bad_volume", 7: "bad_timestamp",
    8: "bad_symbol", 9: "bad_envelope", 10: "bad_envelope", 12: "bad_price", 13: "bad_price", 14: None,
}


def _frames(spark):
    return spark.createDataFrame(FRAMES, "seq BIGINT, value STRING")


def _aliases(spark):
    return spark.createDataFrame(ALIASES, "raw_symbol STRING, symbol STRING")


def test_reject_reasons_and_skipped_channels(spark):
    rows = {r.seq: r.reason for r in fr.classify_frames(_frames(spark)).collect()}
    assert rows == EXPECTED_REASONS


def test_normalized_ticks(spark):
    good, _ = fr.split_rejects(_frames(spark))
    rows = {r.seq: r for r in fr.normalize_trades(good, _aliases(spark)).collect()}
    assert (rows[1].symbol, rows[1].price, rows[1].volume, rows[1].time_str) == (
        "BTC/USDT", 43250.5, 0.01, "2024-01-01 00:00:00",
    )
    assert rows[1].timestamp == 1704067200123
    assert (rows[2].symbol, rows[2].price, rows[2].volume) == ("SOLUSDT", 101.5, 2.0)
    assert rows[3].symbol == "ETH/USDT" and rows[3].timestamp == 1704067202000
    assert math.isnan(rows[4].price)
    assert rows[14].price == 0.02613 and rows[14].volume == 23410905.0


def test_time_text_zone_shift(spark):
    good, _ = fr.split_rejects(_frames(spark))
    rows = {r.seq: r for r in fr.normalize_trades(good, _aliases(spark), zone="+07:00").collect()}
    assert rows[1].time_str == "2024-01-01 07:00:00"


def test_unwrap_keeps_numbers_as_written(spark):
    rows = {r.seq: r for r in fr.unwrap_frames(_frames(spark)).collect()}
    assert (rows[2].p, rows[2].q, rows[2].T) == ("101.5", "2", "1704067201000")
    assert (rows[14].p, rows[14].q) == ("0.026130", "23410905.00000000")
    assert rows[7].T == "1704067205000"
    assert rows[9].stream is None and rows[9].s is None
    assert all(getattr(rows[10], c) is None for c in ("stream", "s", "p", "q", "T"))


def _python_unwrap(value):
    """Reference reading: the fields as text, numbers with the digits they were written with."""
    try:
        doc = json.loads(value, parse_float=str, parse_int=str)
    except (TypeError, ValueError):
        return (None,) * 5
    if not isinstance(doc, dict):
        return (None,) * 5
    data = doc["data"] if isinstance(doc.get("data"), dict) else {}
    return (doc.get("stream"), *(data.get(name) for name in "spqT"))


def test_unwrap_digits_beside_strings_that_look_like_json(spark):
    value = '{"x":"\\"p\\":1.50, 2","data":{"n":{"p":7.0},"s":"A","p":376.00000000,"q":-1.5E+3,"T":5}}'
    row = fr.unwrap_frames(spark.createDataFrame([(1, value)], "seq BIGINT, value STRING")).first()
    assert (row.s, row.p, row.q, row["T"]) == ("A", "376.00000000", "-1.5E+3", "5")


def test_channel_filter_is_exact(spark):
    kept = fr.select_channels(_frames(spark), ["btcusdt@trade", "BTCUSDT@trade"]).collect()
    assert [r.seq for r in kept] == [1]


def test_encoded_records_parse_back_to_ticks(spark):
    good, _ = fr.split_rejects(_frames(spark))
    wire = fr.normalize_trades(good, _aliases(spark))
    expected = {r.seq: r.asDict() for r in wire.collect()}
    for r in fr.encode_ticks(wire).collect():
        body = json.loads(r.value)
        assert set(body) == {"symbol", "price", "volume", "timestamp", "time_str"}
        assert r.key == body["symbol"]
        want = expected[r.seq]
        for k in body:
            a, b = body[k], want[k]
            assert (isinstance(a, float) and math.isnan(a) and math.isnan(b)) or a == b
