"""Column expressions: the per-record building blocks of the order job.

Each function takes and returns :class:`pyspark.sql.Column` objects made of
Spark's built-in expressions, so they run inside the JVM, on tables and on
streams alike.
"""
