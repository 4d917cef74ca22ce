"""Whole jobs over a folder of operational tables.

Each job takes ``(spark, tables)`` where ``tables`` is the folder holding the
Parquet tables, reads what it needs with declared schemas, runs the
operators with the job's parameters and returns the result DataFrame.  Jobs
that must leave something behind (a plan table, an export, a log) write it
below the session's ``spark.checkpoint.dir`` and return the stored rows.
"""
