"""Incremental versions of the loads, as Structured Streaming jobs over
arriving log files."""
