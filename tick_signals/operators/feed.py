"""Health of the exchange feed: counts of frames by what became of them, and delays of trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tick_signals.operators import frames

HOUR = 3_600_000_000
SLOW_MS = 2000
#: One over the greatest error in rank of the delay quantiles, as a share of the hour's delays.
RANK_ACCURACY = 2000
SKIPPED = "skipped"


def frame_outcomes(raw: DataFrame) -> DataFrame:
    """``(seq, received_at, status, delay)`` of every frame ``(seq, received_at, value)``, copies included.

    ``delay`` is the time from trade to arrival in milliseconds, for accepted
    frames only; negative where the exchange's clock is ahead.
    """
    env = frames.with_trade_fields(frames.parse_envelope(raw, keep=("seq", "received_at")))
    status = F.when(frames.is_other_channel(F.col("stream")), SKIPPED).when(frames.reject_reason().isNotNull(), frames.REJECTED).otherwise(frames.ACCEPTED)
    traded = F.try_variant_get("T", "$", "bigint")
    # Whole microseconds keep fractions exact; a trade time too large for them is far from any threshold.
    micros = F.try_subtract(F.unix_micros("received_at"), F.try_multiply(traded, F.lit(1000)))
    delay = F.coalesce(micros / 1000, F.unix_millis("received_at") - traded.cast("double"))
    found = frames.computed_once(env.select("seq", "received_at", status.alias("status"), delay.alias("delay")))
    return found.withColumn("delay", F.when(F.col("status") == frames.ACCEPTED, F.col("delay")))


def hourly_health(raw: DataFrame) -> DataFrame:
    """One row per UTC hour of arrival: exact counts and approximate delay quantiles.

    Frames are parsed where they are read; what is shuffled is a few numbers
    for each, and copies are dropped before that as far as one task sees them.
    """
    hour = F.timestamp_micros(F.floor(F.unix_micros("received_at") / HOUR) * HOUR)
    once = frame_outcomes(raw).groupBy("seq").agg(
        F.count("*").alias("stored"), F.min(hour).alias("hour"), F.first("status").alias("status"), F.first("delay").alias("delay")
    )
    counted = lambda name: F.count_if(F.col("status") == name).alias(name)
    quantiles = F.percentile_approx("delay", [0.5, 0.99], RANK_ACCURACY)
    hours = once.groupBy("hour").agg(
        F.count("*").alias("frames"), (F.sum("stored") - F.count("*")).alias("copies"), counted(SKIPPED), counted(frames.REJECTED), counted(frames.ACCEPTED),
        F.count_if(F.col("delay") > SLOW_MS).alias("over_2s"), quantiles.alias("_q"),
    )
    return hours.select("*", F.get("_q", F.lit(0)).alias("delay_p50"), F.get("_q", F.lit(1)).alias("delay_p99")).drop("_q")


def feed_trades(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(seq, received_at, symbol, price)`` of the accepted frames of ``(seq, received_at, value)``, copies included."""
    env = frames.with_trade_fields(frames.parse_envelope(raw, keep=("seq", "received_at")))
    accepted = ~frames.is_other_channel(F.col("stream")) | F.col("stream").isNull()
    found = env.where(accepted & frames.reject_reason().isNull()).select("seq", "received_at", F.try_variant_get("s", "$", "string").alias("raw_symbol"), "price")
    return frames.map_symbols(found, aliases).select("seq", "received_at", "symbol", "price")
