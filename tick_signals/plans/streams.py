"""Streaming jobs over the landed tables, run until the landed data is
consumed (``availableNow``) and returned as their final result.

Each run keeps its checkpoint and outputs under the run's folder in the
shared checkpoint location; calling a job again with the same ``run_id``
resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals import schemas
from tick_signals.operators import candles, messages
from tick_signals.operators.feed import feed_trades
from tick_signals.session import path_exists, run_dir
from tick_signals.sources import records as rec
from tick_signals.sources import signal_table as st
from tick_signals.sources.tables import read_messages, read_table, stream_table
from tick_signals.streaming import cross_check, ingest, processor, snapshot, stateful, summaries

#: How far a trade of the feed may be from a tick to count for its price.
CHECK_REACH = dt.timedelta(minutes=5)


def stream_ingest(
    spark: SparkSession, base: str, run_id: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Frames read as a stream, validated, normalised and published as records keyed by symbol.

    Rejected frames go to ``rejects`` under the run folder. Returns every
    published record.
    """
    out = run_dir(spark, "stream-ingest", run_id)
    frames = stream_table(spark, base, "trade_frames", max_files_per_trigger)
    query = ingest.start_ingest(
        frames,
        read_table(spark, base, "symbol_aliases"),
        sink=f"{out}/records",
        rejects=f"{out}/rejects",
        checkpoint=f"{out}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return rec.read_records(spark, f"{out}/records")


def scored_message_stream(spark: SparkSession, base: str, out: str, max_files_per_trigger: int | None = None, period: int = 6):
    """Start the stateful scorer over the tick topic; returns the two queries (scores, rejects)."""
    stream = read_messages(spark, base, streaming=True, max_files_per_trigger=max_files_per_trigger)
    decoded = messages.classify_messages(stream, keep=("seq",))
    accepted = decoded.where(F.col("reason").isNull())
    scores = (
        stateful.score_stream(accepted, period)
        .writeStream.format("parquet")
        .option("path", f"{out}/scored")
        .option("checkpointLocation", f"{out}/checkpoint-scored")
        .trigger(availableNow=True)
        .start()
    )
    rejects = (
        decoded.where(F.col("reason").isNotNull())
        .select("seq", "reason")
        .writeStream.format("parquet")
        .option("path", f"{out}/rejects")
        .option("checkpointLocation", f"{out}/checkpoint-rejects")
        .trigger(availableNow=True)
        .start()
    )
    return scores, rejects


def stream_rsi_stateful(
    spark: SparkSession, base: str, run_id: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """RSI(6) per symbol over the tick topic as a stream, state carried across batches."""
    out = run_dir(spark, "stream-rsi-stateful", run_id)
    for query in scored_message_stream(spark, base, out, max_files_per_trigger):
        query.awaitTermination()
    return spark.read.schema(schemas.STREAM_SCORED).parquet(f"{out}/scored")


def stream_snapshot(
    spark: SparkSession, base: str, run_id: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest tick per symbol, kept current by a stream over the scored tick stream."""
    out = run_dir(spark, "stream-snapshot", run_id)
    for query in scored_message_stream(spark, base, out, max_files_per_trigger):
        query.awaitTermination()
    scored = spark.readStream.schema(schemas.STREAM_SCORED).parquet(f"{out}/scored")
    query = snapshot.start_snapshot(scored, f"{out}/snapshot", f"{out}/checkpoint-snapshot", available_now=True)
    query.awaitTermination()
    return snapshot.read_snapshot(spark, f"{out}/snapshot")


def stream_signal_table(
    spark: SparkSession, base: str, run_id: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The original processor as a stream over the tick topic; returns the signal table afterwards.

    The table starts as a copy of the stored signals.
    """
    out = run_dir(spark, "stream-signal-table", run_id)
    table = st.ensure_signal_table(spark, f"{out}/table", seed=read_table(spark, base, "market_signals"))
    stream = read_messages(spark, base, streaming=True, max_files_per_trigger=max_files_per_trigger)
    query = processor.start_signal_pipeline(
        spark, stream, table, work=f"{out}/work", checkpoint=f"{out}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return st.read_signals(spark, table)


def _summary_table(
    spark: SparkSession, base: str, out: str, summarise: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None
) -> DataFrame:
    stream = read_messages(spark, base, streaming=True, max_files_per_trigger=max_files_per_trigger)
    summaries.start_summaries(spark, stream, f"{out}/table", f"{out}/work", summarise, combine, available_now=True).awaitTermination()
    empty = summarise(spark.createDataFrame([], schemas.TICKS))
    return spark.read.schema(empty.schema).parquet(f"{out}/table") if path_exists(spark, f"{out}/table") else empty


def stream_candles(spark: SparkSession, base: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One-minute price candles per symbol, kept current by a stream over the tick topic."""
    out = run_dir(spark, "stream-candles", run_id)
    return candles.candle_prices(_summary_table(spark, base, out, candles.candles, candles.combined_candles, max_files_per_trigger))


def trading_bursts(spark: SparkSession, base: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of trading per symbol, less than a minute between ticks, kept current by a stream over the tick topic."""
    out = run_dir(spark, "trading-bursts", run_id)
    return candles.burst_prices(_summary_table(spark, base, out, candles.bursts, candles.combined_bursts, max_files_per_trigger))


def price_cross_check(
    spark: SparkSession, base: str, reach: dt.timedelta = CHECK_REACH, run_id: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every tick of the topic with the prices at which the feed traded around its arrival, both read as streams."""
    out = run_dir(spark, "price-cross-check", run_id)
    decoded = messages.classify_messages(read_messages(spark, base, streaming=True, max_files_per_trigger=max_files_per_trigger), keep=("seq", "published_at"))
    trades = feed_trades(stream_table(spark, base, "trade_frames", max_files_per_trigger), read_table(spark, base, "symbol_aliases"))
    micros = reach // dt.timedelta(microseconds=1)
    cross_check.start_cross_check(spark, cross_check.events(decoded.where("reason IS NULL"), trades), out, micros, available_now=True).awaitTermination()
    return cross_check.checked_so_far(spark, out, micros)
