"""cartflow: an e-commerce order job on Spark.

The job decodes JSON order messages, splits customer names and postal
addresses, totals each order, routes payment records to per-currency history
tables, emits stock-update messages and quarantines messages it cannot
process.  Every step is a DataFrame transformation built from Spark's own
expressions, so one code path serves Structured Streaming and batch backfills.
"""

__version__ = "0.1.0"
