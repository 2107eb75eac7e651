"""Structured Streaming jobs that incrementally update stored tables.

Spark may replay a micro-batch after a restart. All jobs in this package write idempotently, which
gives exactly-once semantics for each input row.
"""
