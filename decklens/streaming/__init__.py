"""Structured Streaming jobs that keep the daily tables current as submissions arrive."""
