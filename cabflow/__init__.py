"""cabflow: batch and streaming analytics over taxi trip records and live ride messages.

Every job is a composition of DataFrame, Spark SQL and Structured Streaming
operations. ``cabflow.plans`` holds the runnable jobs, each taking a
``SparkSession`` and the folder that holds the input tables.
"""

__version__ = "0.1.0"
