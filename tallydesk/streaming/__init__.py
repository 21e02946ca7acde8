"""Structured Streaming jobs that incrementally update the desk's tables.

Each job produces the same final table regardless of micro-batch boundaries or the number of
restarts.
"""
