"""inboxlens: inbox analytics over two-way SMS message logs, on Spark.

Operators are plain functions from DataFrames to DataFrames (see
``inboxlens.operators``); ``inboxlens.plans`` runs them over a folder of
tables and ``inboxlens.streaming`` keeps results current over arriving files.
"""

__version__ = "0.1.0"
