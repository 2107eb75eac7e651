"""Operators for battle reports: JSON Lines records that each describe one attack."""
