"""eventide: event, log and text analytics as composable Spark DataFrame jobs.

Every job is a plain function over DataFrames (``DataFrame -> DataFrame``) so it
composes with ``df.transform``; the named jobs in :mod:`eventide.plans` wire the
operators to tables and run streams to completion.
"""

__all__ = ["session"]
