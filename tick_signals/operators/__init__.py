"""DataFrame-to-DataFrame operators: ingest, indicators, signals, history, views."""
