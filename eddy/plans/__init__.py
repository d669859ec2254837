"""Named jobs over a folder of tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the raw
tables of ``data_dir`` and returns its result lazily.  Where the result can be
stated in SQL, the module keeps that SQL beside the job as ``<JOB>_SQL``; it is
written for DuckDB over the same tables and serves as an independent check.
"""
