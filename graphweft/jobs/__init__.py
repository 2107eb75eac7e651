"""Batch jobs that read input, apply operators and persist the results to tables.

Every job can be rerun after an interruption without losing or duplicating data.
"""
