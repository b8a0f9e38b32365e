"""Batch and streaming inputs: landed tables, topics in the broker row schema, text files."""
