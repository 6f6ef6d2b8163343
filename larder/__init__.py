"""larder: restaurant bookings and orders analytics on Spark.

The package turns the raw operational tables of a restaurant booking and
ordering service (users, restaurants, dishes, bookings, orders, referrals and
the delivery-zone graph) into a month-partitioned star schema, warehouse views,
analysis reports, a property graph with delivery routing, a menu search index,
batch versions of the application's business rules and data-quality checks.

Everything is expressed as Spark DataFrame operations so that the work is
partitioned and shuffled by Spark; see ``larder.jobs`` for the entry points
that take ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
