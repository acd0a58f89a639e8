"""Structured Streaming jobs: the event producer and the consumers of the observation and alert feeds."""
