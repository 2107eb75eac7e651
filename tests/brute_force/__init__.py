"""Brute-force, pure-Python reference implementations for queries that have no reference SQL."""
