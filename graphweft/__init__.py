"""Spark jobs for view graphs, server logs, battle reports and OWL ontologies."""

__version__ = "0.1.0"
