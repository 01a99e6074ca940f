"""Streams that keep stored summaries of the ticks current."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tick_signals.operators.candles import priced_ticks
from tick_signals.operators.messages import classify_messages
from tick_signals.session import remove_own
from tick_signals.sources.summary_table import add_summaries


def start_summaries(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    work: str,
    summarise: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the table at ``path`` holding the summaries of all priced ticks of a stream ``(seq, value)``.

    Each batch is summed up by ``summarise`` and added with ``combine``.
    Copies of a message (same seq) count once however far apart they come, for
    which the stream remembers every seq; late ticks revise their own day.
    ``work`` holds the checkpoint and the staged batch.
    """

    finished: list[int] = []

    def add(batch: DataFrame, batch_id: int) -> None:
        ticks = priced_ticks(classify_messages(batch))
        add_summaries(spark, summarise(ticks), path, f"{work}/batch={batch_id}", combine)
        # The batches before this one are committed and can't be retried any more.
        for earlier in finished:
            remove_own(spark, f"{work}/batch={earlier}")
        finished[:] = [batch_id]

    writer = messages.select("seq", "value").dropDuplicates(["seq"]).writeStream.foreachBatch(add).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
