"""Holds every tick of the topic against the exchange feed while both stream in.

One stream reads both sources. A tick waits until both have passed the end of
its window; until then it is kept with the trades that waiting or coming ticks
can still need. That store has a version for each batch, so a repeated batch
starts from what its first attempt saw. Either source may run ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tick_signals.operators import ranges
from tick_signals.session import list_names, path_exists, remove_own

TICK, TRADE = "tick", "trade"
EVENT_SCHEMA = "kind STRING, seq BIGINT, at BIGINT, symbol STRING, price DOUBLE"
CHECK_SCHEMA = "seq BIGINT, symbol STRING, published_at TIMESTAMP, price DOUBLE, matches BIGINT, low DOUBLE, high DOUBLE, outside DOUBLE"


def events(ticks: DataFrame, trades: DataFrame) -> DataFrame:
    """Both sources as one stream of :data:`EVENT_SCHEMA`, with arrival times in microseconds."""
    as_events = lambda df, kind, time: df.select(F.lit(kind).alias("kind"), "seq", F.unix_micros(time).alias("at"), "symbol", "price")
    return as_events(ticks, TICK, "published_at").unionByName(as_events(trades.where(~F.isnan("price")), TRADE, "received_at"))


def checked(waiting: DataFrame, trades: DataFrame, reach: int) -> DataFrame:
    """Ticks with the number and price range of their symbol's trades up to ``reach`` microseconds before and after."""
    asked = waiting.select("symbol", (F.col("at") - reach).alias("at"), F.struct("seq", "at", "price").alias("row"))
    price = F.col("traded")
    totals = {"matches": (F.count, F.sum, price), "low": (F.min, F.min, price), "high": (F.max, F.max, price)}
    found = ranges.with_totals(asked, trades.select("symbol", "at", F.col("price").alias("traded")), ("symbol",), F.lit(2 * reach), totals)
    paid = F.col("row.price")
    outside = F.when(paid > F.col("high"), paid - F.col("high")).when(paid < F.col("low"), paid - F.col("low")).otherwise(F.lit(0.0))
    return found.select(
        "row.seq", "symbol", F.timestamp_micros("row.at").alias("published_at"), "row.price", "matches", "low", "high",
        F.when((F.col("matches") > 0) & paid.isNotNull() & ~F.isnan(paid), outside).alias("outside"),
    )


def _version(work: str, batch_id: int) -> str:
    return f"{work}/waiting/v={batch_id}"


def start_cross_check(spark: SparkSession, arriving: DataFrame, out: str, reach: int, available_now: bool = False) -> StreamingQuery:
    """Release every tick of the stream ``arriving`` (see :func:`events`) once its window has passed.

    Each source must arrive in the order of its times; copies count once.
    Released rows go to ``out/released``.
    """

    made: list[str] = []

    def release(batch: DataFrame, batch_id: int) -> None:
        known = batch
        if path_exists(spark, _version(out, batch_id)):
            known = known.unionByName(spark.read.schema(EVENT_SCHEMA).parquet(_version(out, batch_id)))
        known = known.persist()
        try:
            seen = known.groupBy("kind").agg(F.max("at")).collect()
            # With only one source so far, nothing is known to have passed.
            passed = min(at for _, at in seen) - reach if len(seen) == 2 else None
            ready = F.col("at") < F.lit(passed) if passed is not None else F.lit(False)
            ticks, trades = known.where(F.col("kind") == TICK), known.where(F.col("kind") == TRADE)
            checked(ticks.where(ready), trades, reach).write.mode("overwrite").parquet(f"{out}/released/batch={batch_id}")
            # Ticks still to come are no older than the newest seen, those waiting no older than what has passed.
            needed = F.col("at") >= F.lit(passed - reach) if passed is not None else F.lit(True)
            kept = ticks.where(~ready).unionByName(trades.where(needed))
            kept.write.mode("overwrite").parquet(_version(out, batch_id + 1))
        finally:
            known.unpersist()
        # The batches before this one are committed; nothing will ask for what they began with.
        made.append(_version(out, batch_id + 1))
        while len(made) > 2:
            remove_own(spark, made.pop(0))

    unique = arriving.dropDuplicates(["kind", "seq"])
    writer = unique.writeStream.foreachBatch(release).option("checkpointLocation", f"{out}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def checked_so_far(spark: SparkSession, out: str, reach: int) -> DataFrame:
    """Released ticks, and those still waiting with the trades that have arrived by now."""
    released = spark.read.schema(CHECK_SCHEMA).parquet(f"{out}/released").drop("batch")
    newest = max(int(name.removeprefix("v=")) for name in list_names(spark, f"{out}/waiting"))
    known = spark.read.schema(EVENT_SCHEMA).parquet(_version(out, newest))
    waiting = checked(known.where(F.col("kind") == TICK), known.where(F.col("kind") == TRADE), reach)
    return released.unionByName(waiting)
