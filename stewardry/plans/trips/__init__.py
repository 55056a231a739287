"""Taxi trips: quality rules, corrections, code lists, monitoring and summaries."""
