"""fleetstat: rental-hire analytics on Spark.

Turns raw vehicle-rental exports (rentals, vehicles, users, locations, all
text) into typed rentals, metric tables and reports, using only the
DataFrame and SQL APIs so every step is planned by Catalyst and runs on any
Spark cluster.

Sub-packages:

* ``functions``  column expressions: parsing of raw text, exact rounding.
* ``operators``  DataFrame -> DataFrame building blocks (typing, dimension
  pairing, ranking, data-quality checks, version handling, sketches).
* ``plans``      the metric tables, reports, history and forecast jobs.
* ``sources``    CSV and Parquet input/output and the Spark catalog.
* ``streaming``  Structured Streaming versions of the metric tables.
* ``queries``    one function per named query, taking ``(spark, root)``
  where ``root`` holds the raw tables as ``<name>.parquet``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "queries"]
