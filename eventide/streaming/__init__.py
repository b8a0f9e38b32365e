"""Structured Streaming jobs: runners, windowed and stateful counts, stream joins."""
