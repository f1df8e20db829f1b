"""Jobs composed from the operators.

Every job named here takes ``(spark, folder)``, where ``folder`` holds the raw
tables ``store_locations``, ``inventory`` and ``sales_transactions`` as Parquet,
and returns a DataFrame. Jobs that write tables write under the session's shared
checkpoint folder.
"""
