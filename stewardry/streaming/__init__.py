"""Structured Streaming jobs.

No job uses a watermark, because late rows must never be dropped. State that scales with the result is kept in Spark's
state store. State that scales with the input is kept in data lake tables, where it can be pruned by week.
"""
