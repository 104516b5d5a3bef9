"""Structured Streaming jobs.

The consumer writes the topic to the sink, one row per transaction. Monitors that count transactions read the sink
as separate streams, so deduplication happens once upstream and each monitor can be stopped independently.
"""
