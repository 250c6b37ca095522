"""Period-comparison analytics on Spark.

Compares measurements across time periods: a weighted index of several
measures, means before and after a cutoff or between two ranges, yearly means
and their changes, largest movers and unbroken trends, and an ordered text
report.  Every analysis is a DataFrame transformation built from Spark's own
expressions, so the same code runs on a small CSV file or a large Parquet table.
"""

__version__ = "0.1.0"
