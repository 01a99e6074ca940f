"""End-to-end jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the tables
(``trade_frames``, ``tick_messages``, ``trade_ticks``, ``market_signals``,
``symbol_aliases`` as Parquet) and returns its result as a DataFrame. Jobs
that write (signal table upserts, published records, streams) write under the
session's shared checkpoint folder and return what they wrote, read back.
"""
