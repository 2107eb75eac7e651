"""Readers for input tables, text files and RDF/XML documents, and storage for result tables."""
