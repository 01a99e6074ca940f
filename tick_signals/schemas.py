"""Declared schemas of every shape the jobs read or write.

Nothing is inferred: sources are read with these schemas so that a stray file
or a changed writer fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw exchange frames as landed: arrival position, arrival time, frame text.
TRADE_FRAMES = _schema(("seq", LongType()), ("received_at", TimestampType()), ("value", StringType()))

# Messages on the tick topic: offset, publish time, UTF-8 JSON body.
TICK_MESSAGES = _schema(("seq", LongType()), ("published_at", TimestampType()), ("value", BinaryType()))

# Decoded ticks, as archived and as produced by the decoders.
TICKS = _schema(
    ("seq", LongType()),
    ("symbol", StringType()),
    ("price", DoubleType()),
    ("volume", DoubleType()),
    ("timestamp", TimestampType()),
    ("time_str", StringType()),
)

# The wire tick: what the normaliser publishes (timestamp in epoch ms).
WIRE_TICK = _schema(
    ("symbol", StringType()),
    ("price", DoubleType()),
    ("volume", DoubleType()),
    ("timestamp", LongType()),
    ("time_str", StringType()),
)

# The signal table, unique on (symbol, timestamp).
SIGNALS = _schema(
    ("symbol", StringType()),
    ("timestamp", TimestampType()),
    ("price", DoubleType()),
    ("signal", StringType()),
)

# Display names of raw exchange symbols.
SYMBOL_ALIASES = _schema(("raw_symbol", StringType()), ("symbol", StringType()))

# Published tick records: arrival position, message key, JSON value.
TICK_RECORDS = _schema(("seq", LongType()), ("key", StringType()), ("value", StringType()))

# Scored ticks as the stateful stream emits them.
STREAM_SCORED = _schema(
    ("seq", LongType()),
    ("symbol", StringType()),
    ("timestamp", TimestampType()),
    ("price", DoubleType()),
    ("rsi", DoubleType()),
    ("signal", StringType()),
)

# Per-symbol state carried across micro-batches by the stateful scorer:
# the last prices (NaN for missing) and how many ticks were seen (capped at the
# period).
STREAM_STATE = _schema(
    ("prices", ArrayType(DoubleType())),
    ("seen", LongType()),
)

TABLES = {
    "trade_frames": TRADE_FRAMES,
    "tick_messages": TICK_MESSAGES,
    "trade_ticks": TICKS,
    "market_signals": SIGNALS,
    "symbol_aliases": SYMBOL_ALIASES,
}
