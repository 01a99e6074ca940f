"""The micro-batch signal processor: each batch of tick messages is scored
against the newest stored prices of its symbols and upserted into the signal
table.

Per batch: decode and validate the messages (rejects go to quarantine), put
each symbol's newest ``depth`` stored prices ahead of its new ticks (in
arrival order), score RSI, upsert BUY/SELL/HOLD by (symbol, timestamp), and
record the new newest prices. That history is kept as a small side table
versioned by batch id: batch N reads the last version before N and writes
version N, so a replayed batch sees exactly what its first attempt saw and
never its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tick_signals.operators import history, messages, views
from tick_signals.session import list_names, path_exists, remove_own
from tick_signals.sources import signal_table as st
from tick_signals.streaming.copies import first_copies

#: Batches whose staged upserts and history stay on disk.
KEPT_BATCHES = 2
HISTORY_SCHEMA = "symbol STRING, timestamp TIMESTAMP, price DOUBLE"


def _version_name(batch_id: int) -> str:
    return f"v={batch_id:012d}"


def seed_history(spark: SparkSession, table: str, work: str, depth: int) -> None:
    """Freeze every symbol's ``depth`` newest stored prices once, before the first batch."""
    seed = f"{work}/history/{_version_name(0)}"
    if not path_exists(spark, f"{seed}/_SUCCESS"):
        newest = views.newest_n(st.read_signals(spark, table), depth, out="_r")
        newest.select("symbol", "timestamp", "price").write.mode("overwrite").parquet(seed)


def history_before(spark: SparkSession, work: str, batch_id: int) -> DataFrame:
    """The history batch ``batch_id`` starts from: the newest version up to
    its own number (version N+1 is written by batch N; version 0 is the seed)."""
    names = [
        n for n in list_names(spark, f"{work}/history")
        if n.startswith("v=") and path_exists(spark, f"{work}/history/{n}/_SUCCESS")
    ]
    current = _version_name(batch_id)
    earlier = [n for n in names if n <= current]
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{work}/history/{earlier[-1]}")


def score_batch(
    accepted: DataFrame, previous: DataFrame, period: int = 6, depth: int = history.HISTORY_DEPTH
) -> DataFrame:
    """Accepted ticks of one batch scored in arrival order after their symbols' history."""
    seeds = history.history_for(accepted, previous, depth)
    return history.score_increment(accepted, seeds, period=period, order="arrival")


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    table: str,
    work: str,
    period: int = 6,
    depth: int = history.HISTORY_DEPTH,
    record_id: tuple[str, ...] = ("seq",),
) -> None:
    """Score one micro-batch of messages (``record_id`` and ``value``) and upsert it into ``table``."""
    # The last part of a record's id gives a symbol's ticks their order.
    numbered = batch.select(*record_id[:-1], F.col(record_id[-1]).alias("seq"), "value")
    decoded = messages.classify_messages(numbered, keep=(*record_id[:-1], "seq")).persist()
    try:
        if decoded.isEmpty():
            return
        rejects = decoded.where("reason IS NOT NULL").select(*record_id[:-1], F.col("seq").alias(record_id[-1]), "reason")
        rejects.write.mode("overwrite").parquet(f"{work}/rejects/batch={batch_id}")
        accepted = decoded.where("reason IS NULL").select("seq", "symbol", "price", "volume", "timestamp", "time_str")
        previous = history_before(spark, work, batch_id)
        scored = score_batch(accepted, previous, period, depth).persist()
        try:
            st.upsert_signals(spark, scored.select(*st.COLUMNS, "seq"), table, stage=f"{work}/upserts/batch={batch_id}")
            # The next batch's history: newest rows of the old history with
            # this batch's rows upserted over it.
            merged = st.merge_signals(
                previous.select("symbol", "timestamp", "price", F.lit(None).cast("string").alias("signal")),
                scored.select(*st.COLUMNS, "seq"),
            )
            newest = views.newest_n(merged, depth, out="_r").select("symbol", "timestamp", "price")
            newest.write.mode("overwrite").parquet(f"{work}/history/{_version_name(batch_id + 1)}")
        finally:
            scored.unpersist()
    finally:
        decoded.unpersist()


def start_signal_pipeline(
    spark: SparkSession,
    messages_stream: DataFrame,
    table: str,
    work: str,
    checkpoint: str,
    period: int = 6,
    depth: int = history.HISTORY_DEPTH,
    available_now: bool = False,
    record_id: tuple[str, ...] = ("seq",),
    seen: str | None = None,
) -> StreamingQuery:
    """Start the processor over a stream of messages: ``record_id`` and ``value``.

    ``record_id`` names a record: its seq, or partition and offset for a topic
    with several partitions, where all of a symbol's records share one. A
    symbol's ticks are scored in the order of the last part.

    ``work`` holds the versioned history and quarantined messages; both it
    and ``checkpoint`` must survive restarts. Copies of a message (same id)
    are dropped however late they come; messages that land late are scored in
    the batch they arrive in. What only a retry of a batch would need (staged
    upserts and earlier history) is removed once the next batches are done.

    With ``seen``, record ids are kept in that folder instead of the state. That
    suits streams that are run now and then, with few large batches.
    """
    if depth < period:
        raise ValueError("history depth must be at least the RSI period")
    st.ensure_signal_table(spark, table)
    seed_history(spark, table, work, depth)
    unique = messages_stream if seen else messages_stream.dropDuplicates(list(record_id))
    finished: list[int] = []

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = first_copies(batch, batch_id, record_id, seen) if seen else batch
        process_batch(spark, rows, batch_id, table, work, period, depth, record_id)
        finished.append(batch_id)
        while len(finished) > KEPT_BATCHES:
            oldest = finished.pop(0)
            # A batch without messages leaves the history before it in use.
            if path_exists(spark, f"{work}/history/{_version_name(finished[0] + 1)}"):
                remove_own(spark, f"{work}/history/{_version_name(oldest + 1)}")
            remove_own(spark, f"{work}/upserts/batch={oldest}")

    writer = unique.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
