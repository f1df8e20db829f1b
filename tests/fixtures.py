"""A hand-written set of raw exports covering every cleaning and model edge case.

All names, ids and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillwise.contracts import RAW_SCHEMAS

STORES = [
    ("S-1", "North", "Avon", "East"),
    ("s-2", "Web", "N/A", "N/A"),
    ("S-3", "South", "Bath", "West"),
]

PRODUCTS = [
    ("P-1", "Tea", "drinks", "5", "5", "1.00", "Acme, Ltd"),
    ("P-2", "Soap", "home care ", None, "10", "2.00", None),
    ("P-3", "Pen", "Stationery", "8", "10", "0.50", "Inko"),
    ("P-3", "Pen", "office", "12", "10", "0.50", "Inko"),
    ("P-4", "Rice", "GRAINS", "0", "3", "4.00", "Bulk"),
]

_T0 = dt.datetime(2024, 3, 20, 1, 0)

# (9 business columns), landing file and line
_SALES = [
    ("T1", "2024-03-05", "S-1", "P-1", "1", "1.00", "CARD", "in-store", "walk-in"),
    ("T1", "2024-03-05", "S-1", "P-1", "1", "1.00", "CARD", "in-store", "walk-in"),
    (None,) * 9,
    (None,) * 9,
    ("T2", "3/6/2024", "s-1", "P-3", "1", "1.01", "gcash", "ONLINE", "member"),
    ("T3", "07-Mar-2024", "s-2", "P-2", "4.0", "2.50", " cash ", "Online", None),
    ("T4", "2024-03-08", "S-1", "P-1", "-2", "1.00", "Cash", "In-Store", "Member"),
    ("T5", "2024-03-09", "S-1", "P-1", "abc", "1.00", "Cash", "In-Store", None),
    ("T6", "2024-03-10", "S-2", "P-4", "-1", None, "Cash", "Online", "N/A"),
    ("T7", "2024-03-11", "S-2", "P-4", "0", "3.00", "Card", "Online", "Member"),
    ("T8", "2024-03-12", "S-9", "P-1", "1", "1.00", "Card", "Online", "Member"),
    ("T9", "2024-03-13", None, "P-1", "1", "1.00", "Card", "Online", "Member"),
    ("T10", "13/01/2024", "S-1", "P-1", "1", "1.00", "Card", "Online", "Member"),
    ("T11", "2024-03-14", "S-1", "P-9", "1", "1.00", "Card", "Online", "Member"),
]


def sales_rows():
    rows = []
    for i, r in enumerate(_SALES):
        rows.append((*r, "exports/a.csv", i + 2, _T0))
    return rows


def write_fixture(spark: SparkSession, folder: str, extra_sales=()) -> str:
    spark.createDataFrame(STORES, RAW_SCHEMAS["store_locations"]).write.mode("overwrite").parquet(
        f"{folder}/store_locations.parquet"
    )
    spark.createDataFrame(PRODUCTS, RAW_SCHEMAS["inventory"]).write.mode("overwrite").parquet(f"{folder}/inventory.parquet")
    spark.createDataFrame(sales_rows() + list(extra_sales), RAW_SCHEMAS["sales_transactions"]).write.mode(
        "overwrite"
    ).parquet(f"{folder}/sales_transactions.parquet")
    return folder
