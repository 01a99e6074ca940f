"""Market tick analytics on Spark.

Cleans raw trade frames and tick messages, scores every tick of every symbol
with the Relative Strength Index (RSI), classifies it BUY, SELL or HOLD, keeps
the results in a signal table keyed by (symbol, timestamp), and derives the
monitoring views (latest state, chart series, recent history) from that table.
The same column logic serves batch backfills and checkpointed streams.
"""

__version__ = "0.1.0"
