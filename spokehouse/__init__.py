"""spokehouse: a bike-hire warehouse on Spark.

Loads raw operational exports into validated operational tables, builds
insert-only dimensions and fact tables with stable surrogate keys, and
answers usage, revenue and maintenance questions, all as DataFrame jobs.
"""

__version__ = "0.1.0"
