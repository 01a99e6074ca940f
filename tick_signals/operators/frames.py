"""Raw exchange trade frames: channel filter, envelope parsing, validation,
normalisation to wire ticks, symbol aliases and record encoding.

A frame is JSON text ``{"stream": "<symbol>@<channel>", "data": {...}}``. The
envelope is parsed once into a variant, which keeps JSON types (a quoted
``"123"`` is not the integer 123) and numbers exactly as written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tick_signals.functions import numbers, times

TRADE_CHANNEL_SUFFIX = "@trade"

# Reject reasons, in the order they are tested.
BAD_ENVELOPE = "bad_envelope"
BAD_SYMBOL = "bad_symbol"
BAD_PRICE = "bad_price"
BAD_VOLUME = "bad_volume"
BAD_TIMESTAMP = "bad_timestamp"


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its columns fixed as generator output.

    Spark pushes a filter below the projection that computes the columns it
    tests and copies their expressions into it, so a filter on a parsed field
    would parse every frame twice. Generator output cannot be copied that
    way: behind this point each expression runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def parse_envelope(frames: DataFrame, keep: Iterable[str] = ("seq",)) -> DataFrame:
    """Frames with their JSON envelope parsed: the columns of ``keep`` plus

    ``is_frame`` (the value is a JSON object with an object ``data``),
    ``stream`` (the top-level stream field as text), the variants ``s``,
    ``p``, ``q``, ``T`` of the data object (NULL when absent) and their JSON
    types ``s_type`` ... ``T_type``. Each is computed once per row; later
    projections only read them.
    """
    keep = list(keep)
    doc = frames.select(*keep, F.try_parse_json(F.col("value")).alias("_doc"))
    fields = doc.select(
        *keep,
        numbers.variant_type(_field(F.col("_doc"), "$.data")).alias("_data_type"),
        _text(_field(F.col("_doc"), "$.stream")).alias("stream"),
        *[_field(F.col("_doc"), f"$.data.{name}").alias(name) for name in "spqT"],
    )
    typed = fields.select(
        *keep,
        numbers.is_json_object(F.lit(None), F.col("_data_type")).alias("is_frame"),
        "stream",
        *["s", "p", "q", "T"],
        *[numbers.variant_type(F.col(name)).alias(f"{name}_type") for name in "spqT"],
    )
    return computed_once(typed)


def select_channels(frames: DataFrame, channels: Iterable[str]) -> DataFrame:
    """Frames whose top-level ``stream`` string is one of ``channels``, exactly.

    Frames that are not JSON, lack ``stream`` or name another channel are
    dropped; copies stay. Columns are unchanged.
    """
    channels = list(channels)
    stream = F.try_variant_get(F.try_parse_json(F.col("value")), "$.stream", "variant")
    return frames.where(numbers.is_json_string(stream) & F.try_variant_get(stream, "$", "string").isin(channels))


def unwrap_frames(frames: DataFrame) -> DataFrame:
    """``(seq, stream, s, p, q, T)``: envelope fields as JSON text.

    Strings lose their quotes, numbers keep their written digits; a missing
    field or JSON null is NULL. Names are case-sensitive (``t`` is not ``T``).
    """
    env = parse_envelope(frames, keep=("seq", "value"))
    fraction = {name: F.col(f"{name}_type").rlike(numbers.VARIANT_FRACTION_TYPES) for name in "spqT"}
    # Numbers with a fraction or exponent are rare, so only their frames are parsed again.
    written = F.when(
        F.coalesce(*[F.when(is_one, F.lit(True)) for is_one in fraction.values()]),
        F.try_parse_json(numbers.quoted_numbers(F.col("value"))),
    )

    def data_text(name: str) -> Column:
        as_written = F.try_variant_get(F.col("_written"), f"$.data.{name}", "string")
        return F.when(F.col("is_frame"), F.when(fraction[name], as_written).otherwise(_text(F.col(name)))).alias(name)

    return env.withColumn("_written", written).select("seq", "stream", *[data_text(name) for name in "spqT"])


def is_other_channel(stream: Column) -> Column:
    """A frame of a channel other than trades (depth, aggregated trades, ...)."""
    return stream.isNotNull() & ~stream.endswith(TRADE_CHANNEL_SUFFIX)


def with_trade_fields(env: DataFrame) -> DataFrame:
    """Parsed frames plus ``price`` and ``volume`` as doubles (NULL when not numeric)."""
    p_num, p_txt = numbers.json_number_parts(F.col("p"), F.col("p_type"))
    q_num, q_txt = numbers.json_number_parts(F.col("q"), F.col("q_type"))
    parts = env.select(
        "*", p_num.alias("_p_num"), p_txt.alias("_p_txt"), q_num.alias("_q_num"), q_txt.alias("_q_txt")
    )
    return parts.select(
        *env.columns,
        numbers.json_number_from_parts(F.col("_p_num"), F.col("_p_txt")).alias("price"),
        numbers.json_number_from_parts(F.col("_q_num"), F.col("_q_txt")).alias("volume"),
    )


def reject_reason() -> Column:
    """First failed check of a parsed frame, or NULL when it makes a tick.

    Needs the columns of :func:`with_trade_fields`.
    """

    def not_finite(x: Column) -> Column:
        return x.isNull() | (F.abs(x) == F.lit(float("inf")))

    return (
        F.when(~F.col("is_frame"), F.lit(BAD_ENVELOPE))
        .when(~numbers.is_json_string(F.col("s"), F.col("s_type")), F.lit(BAD_SYMBOL))
        .when(not_finite(F.col("price")), F.lit(BAD_PRICE))
        .when(not_finite(F.col("volume")), F.lit(BAD_VOLUME))
        .when(~numbers.is_json_integer(F.col("T"), F.col("T_type")), F.lit(BAD_TIMESTAMP))
    )


def classify_frames(frames: DataFrame) -> DataFrame:
    """Trade frames with a ``reason`` column; frames of other channels are skipped.

    Keeps ``seq`` and ``value`` and the parsed fields, so accepted rows can be
    normalised without parsing again.
    """
    env = parse_envelope(frames, keep=("seq", "value")).where(~is_other_channel(F.col("stream")))
    return computed_once(with_trade_fields(env).withColumn("reason", reject_reason()))


def split_rejects(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)`` of trade frames: parsed good frames, and ``(seq, value, reason)``."""
    classified = classify_frames(frames)
    good = classified.where(F.col("reason").isNull())
    bad = classified.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    return good, bad


def map_symbols(df: DataFrame, aliases: DataFrame, raw: str = "raw_symbol", out: str = "symbol") -> DataFrame:
    """Adds ``out``: the display name of ``raw`` from ``aliases``, else ``raw`` itself.

    Matching is exact text. The alias table is a small dimension; the planner
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    names = aliases.select(F.col("raw_symbol").alias("_alias_key"), F.col("symbol").alias("_alias_name"))
    joined = df.join(names, df[raw] == names["_alias_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_alias_name"), F.col(raw))).drop("_alias_key", "_alias_name")


def normalize_trades(accepted: DataFrame, aliases: DataFrame, zone: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted frames (from :func:`split_rejects`) to wire ticks
    ``(seq, symbol, price, volume, timestamp, time_str)`` plus the columns of ``keep``.

    ``timestamp`` stays epoch milliseconds; ``time_str`` is that instant's
    wall clock in ``zone`` to the second.
    """
    ticks = accepted.select(
        "seq",
        _text(F.col("s")).alias("raw_symbol"),
        "price",
        "volume",
        F.try_variant_get(F.col("T"), "$", "bigint").alias("timestamp"),
        *keep,
    )
    named = map_symbols(ticks, aliases)
    return named.select(
        "seq", "symbol", "price", "volume", "timestamp", times.time_text(F.col("timestamp"), zone).alias("time_str"), *keep
    )


ACCEPTED = "accepted"
REJECTED = "rejected"


def triage_frames(frames: DataFrame, aliases: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every trade frame once, as a wire tick or as a reject, in one pass.

    Columns: seq, status (``accepted`` or ``rejected``), reason, value (kept
    for rejects only), and the wire tick fields symbol, price, volume,
    timestamp (epoch ms) and time_str (NULL for rejects). Written
    partitioned by status it is both the ticks to score and the quarantine,
    and the frames are parsed only once.
    """
    classified = classify_frames(frames)
    accepted = F.col("reason").isNull()
    fields = classified.select(
        "seq",
        F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        "reason",
        F.when(~accepted, F.col("value")).alias("value"),
        F.when(accepted, _text(F.col("s"))).alias("raw_symbol"),
        F.when(accepted, F.col("price")).alias("price"),
        F.when(accepted, F.col("volume")).alias("volume"),
        F.when(accepted, F.try_variant_get(F.col("T"), "$", "bigint")).alias("timestamp"),
    )
    named = map_symbols(fields, aliases)
    return named.select(
        "seq", "status", "reason", "value", "symbol", "price", "volume", "timestamp",
        times.time_text(F.col("timestamp"), zone).alias("time_str"),
    )


def decoded_from_wire(wire: DataFrame) -> DataFrame:
    """Wire ticks with ``timestamp`` as a TIMESTAMP, the shape scoring expects."""
    return wire.withColumn("timestamp", times.event_time(F.col("timestamp")))


def encode_ticks(wire: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire ticks as records ``(seq, key, value)``: the symbol as key and the
    five tick fields as a JSON object, nulls written as null and NaN or the
    infinities as the bare literals ``NaN``, ``Infinity`` and ``-Infinity``.
    The columns of ``keep`` follow.
    """
    body = F.struct("symbol", "price", "volume", "timestamp", "time_str")
    text = F.to_json(body, {"ignoreNullFields": "false"})
    # Spark quotes non-finite doubles; the two number fields get them bare.
    bare = F.regexp_replace(text, r'"(price|volume)":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return wire.select("seq", F.col("symbol").alias("key"), bare.alias("value"), *keep)
