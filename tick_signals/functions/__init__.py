"""Column expressions: numbers from text, event times, display text.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and run the same in batch and streaming plans.
"""
