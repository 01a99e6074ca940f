"""Tick messages from the tick topic: decode UTF-8 JSON bodies into typed
ticks and send the ones that cannot be scored to a rejects output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tick_signals.functions import numbers, times
from tick_signals.operators.frames import computed_once

# The five fields a tick message carries. They are read as variants, which keep
# the JSON type of each value: a quoted "1.5" is not the number 1.5.
MESSAGE_FIELDS = ("symbol", "price", "volume", "timestamp", "time_str")

BAD_MESSAGE = "bad_message"
BAD_SYMBOL = "bad_symbol"
BAD_TIMESTAMP = "bad_timestamp"
BAD_PRICE = "bad_price"


def message_text(value: Column) -> Column:
    """A message body as text (bytes taken as UTF-8)."""
    return value.cast("string")


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Messages with ``is_message`` (valid UTF-8 holding a JSON object) and
    the five typed fields, NULL where a field is missing or of another type.

    Texts are JSON strings, prices and volumes JSON numbers or the bare
    literals NaN, Infinity and -Infinity, the timestamp a JSON integer.
    """
    text = message_text(F.col("value"))
    # The parser stops at the end of the first value. As the first of two
    # array elements, a message with anything after its object is malformed.
    listed = F.concat(F.lit("["), text, F.lit(",{}]"))
    schema = f"array<struct<{', '.join(f'{f}: variant' for f in MESSAGE_FIELDS)}>>"
    parsed = messages.select(
        *keep,
        F.is_valid_utf8(text).alias("_utf8"),
        F.from_json(listed, schema, {"allowSingleQuotes": "false"}).alias("_list"),
    )
    is_message = F.col("_utf8") & (F.size("_list") == 2) & F.get("_list", F.lit(0)).isNotNull()
    objects = parsed.select(
        *keep,
        F.coalesce(is_message, F.lit(False)).alias("is_message"),
        F.when(is_message, F.get("_list", F.lit(0))).alias("_m"),
    )

    def typed(name: str, accepts: Callable[[Column], Column], kind: str) -> Column:
        value = F.col(f"_m.{name}")
        return F.when(accepts(value), F.try_variant_get(value, "$", kind)).alias(name)

    return computed_once(
        objects.select(
            *keep,
            "is_message",
            typed("symbol", numbers.is_json_string, "string"),
            typed("price", numbers.is_json_number, "double"),
            typed("volume", numbers.is_json_number, "double"),
            typed("timestamp", numbers.is_json_integer, "bigint"),
            typed("time_str", numbers.is_json_string, "string"),
        )
    )


def decode_ticks(messages: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """``(seq, symbol, price, volume, timestamp, time_str)`` from message bodies.

    ``timestamp`` becomes a TIMESTAMP from epoch milliseconds. Messages that
    are not JSON objects give five NULLs.
    """
    parsed = parse_messages(messages, keep)
    return parsed.select(
        *keep, "symbol", "price", "volume", times.event_time(F.col("timestamp")).alias("timestamp"), "time_str",
        "is_message",
    )


def tick_reject_reason() -> Column:
    """First reason a decoded message cannot be scored, or NULL.

    A NULL or NaN price is accepted (scored as missing); an infinite one is not.
    """
    return (
        F.when(~F.col("is_message"), F.lit(BAD_MESSAGE))
        .when(F.col("symbol").isNull(), F.lit(BAD_SYMBOL))
        .when(F.col("timestamp").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.abs(F.col("price")) == F.lit(float("inf")), F.lit(BAD_PRICE))
    )


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Decoded messages with a ``reason`` column (NULL when accepted)."""
    return decode_ticks(messages, keep).withColumn("reason", tick_reject_reason())
