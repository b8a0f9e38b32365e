"""Named jobs: each function takes ``(spark, data_dir)``, reads the landed tables
under ``data_dir`` and returns the job's result as a DataFrame.

Where a job's result can be stated in plain SQL, the module holds that statement
as a constant named ``<JOB>_SQL``; the tests run it in DuckDB over the same
tables and compare.
"""
