"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Each module holds one
operator with a general interface and, beside it, the job that applies it to a
whole table. Rows are handled one by one wherever the operator allows it: a row
whose id is null or repeated still gets its own result.
"""
