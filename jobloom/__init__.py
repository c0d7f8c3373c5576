"""Job-posting analytics on Spark: from stored job-board pages to demand and salary reports."""

__version__ = "0.1.0"
