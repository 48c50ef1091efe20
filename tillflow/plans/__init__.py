"""The named jobs.

Each job is a function ``job(spark, tables_dir, ...)`` that reads the tables
it needs from ``tables_dir`` and returns its result as a DataFrame.  Jobs with
a stored result write it under the session's shared folder first and return a
read of the stored table.
"""
