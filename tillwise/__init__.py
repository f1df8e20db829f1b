"""Retail data quality, dimensional modelling and reporting on Spark.

The library turns raw point-of-sale, inventory and store exports into a
validated star schema and reports on it. Every step is a DataFrame
transformation built from Spark's own expressions, so it runs the same on a
laptop and on a cluster.

Subpackages:

* ``functions``  column expressions: missing-value markers, Unicode strip and
  title case, date and number parsing.
* ``sources``    declared-schema intake of the raw tables, CSV exports and
  catalog tables.
* ``operators``  cleaning, auditing, modelling, validation, report and profile
  operators (DataFrame in, DataFrame out).
* ``plans``      the jobs: each takes a session and the folder holding the raw
  tables and returns a DataFrame.
* ``streaming``  the incremental ingest of export files as they land.
"""

__version__ = "0.1.0"
