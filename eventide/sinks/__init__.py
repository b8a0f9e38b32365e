"""Outputs: topics, files, keyed indexes and relational tables."""
