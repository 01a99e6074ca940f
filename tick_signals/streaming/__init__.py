"""Structured Streaming jobs: ingest frames, score ticks with per-symbol
state, keep the latest state per symbol, and the micro-batch processor that
scores against stored history and upserts the signal table.

Every job takes a checkpoint location and can be stopped and restarted from
it: sources replay from their committed offsets, stateful operators restore
their state, and per-batch writes are keyed by batch id so a replayed batch
overwrites rather than duplicates.
"""
