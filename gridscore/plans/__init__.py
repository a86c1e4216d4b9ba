"""Runnable jobs over a folder of input tables.

Every job is a function ``job(spark, path) -> DataFrame`` that reads the
tables it needs from ``path`` and returns a lazy plan; nothing runs until the
caller acts on the result (jobs that write files run their writes first).
"""
