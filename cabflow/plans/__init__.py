"""Runnable jobs. Each takes a SparkSession and the folder holding the input tables and returns a DataFrame.

Jobs that write (stages, reports, database tables, catalog tables, stream
sinks) put their outputs in a fresh run folder below ``spark.checkpoint.dir``
unless given explicit paths, and return what they wrote, read back.
"""
