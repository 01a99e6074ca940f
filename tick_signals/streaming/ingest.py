"""Continuous ingest: raw trade frames to published tick records.

Stateless apart from de-duplication: frames are validated, normalised and
encoded batch by batch; records go to the sink keyed by symbol and rejected
frames to a quarantine folder with their reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tick_signals.operators import frames as fr
from tick_signals.sources import records as rec
from tick_signals.streaming.copies import first_copies


def start_ingest(
    frames: DataFrame,
    aliases: DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    rejects: str,
    checkpoint: str,
    zone: str = "UTC",
    available_now: bool = False,
    processing_time: str | None = None,
    seen: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream over ``frames`` (a streaming ``(seq, received_at, value)``).

    Copies of a landed frame (same seq) are dropped however far apart they
    arrive, and frames that land late are never lost: the state keeps every seq
    seen, eight bytes each, so long-running streams want the RocksDB state
    store. Each micro-batch writes its records under
    ``sink/batch=<id>`` and its rejects under ``rejects/batch=<id>``,
    replacing whatever a failed attempt of the same batch left there.
    ``sink`` may also be a function that publishes the records
    ``(seq, key, value)`` of a batch, given its number, to a topic.

    With ``seen``, seqs are kept in that folder instead of the state. That suits
    streams that are run now and then, with few large batches.
    """
    unique = frames if seen else frames.dropDuplicates(["seq"])

    def to_folder(records: DataFrame, batch_id: int) -> None:
        rec.publish_records(records, f"{sink}/batch={batch_id}", mode="overwrite")

    publish = sink if callable(sink) else to_folder

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = first_copies(batch, batch_id, ["seq"], seen) if seen else batch
        classified = fr.classify_frames(rows.select("seq", "value"))
        accepted = F.col("reason").isNull()
        # Rejects pass through without tick fields, so that what is kept for both outputs is small and encoded already.
        fields = {name: F.when(accepted, F.col(name)) for name in ("s", "price", "volume", "T")}
        sorted_out = classified.withColumns({**fields, "rejected": F.when(~accepted, F.col("value"))})
        carried = ("reason", "rejected")
        encoded = fr.encode_ticks(fr.normalize_trades(sorted_out, aliases, zone, carried), carried).persist()
        try:
            publish(encoded.where(accepted).select("seq", "key", "value"), batch_id)
            bad = encoded.where(~accepted).select("seq", F.col("rejected").alias("value"), "reason")
            bad.write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
        finally:
            encoded.unpersist()

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
