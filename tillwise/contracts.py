"""Table contracts: raw export schemas and the staging and model tables.

A contract names a table's columns and types, which columns the model requires,
the declared text widths and the keys. The checks in ``operators.model`` and the
catalog declarations in ``sources.catalog`` both read from here, so the rules live
in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class TableContract:
    """Columns, required columns, text widths, primary key and foreign keys of one table."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    primary_key: tuple[str, ...] = ()
    foreign_keys: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, t, n not in self.required) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


S = StringType()
INT = IntegerType()
MONEY = DecimalType(10, 2)

# ---------------------------------------------------------------- raw exports
STORE_COLUMNS = ("store_id", "store_name", "city", "region")
PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "stock_on_hand",
    "reorder_level",
    "unit_cost",
    "supplier",
)
SALES_BUSINESS_COLUMNS = (
    "transaction_id",
    "date",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "payment_method",
    "channel",
    "customer_type",
)
SALES_LINEAGE_COLUMNS = ("source_file", "line_number", "exported_at")
LANDING_ORDER = ("exported_at", "source_file", "line_number")

RAW_SCHEMAS: dict[str, StructType] = {
    "store_locations": StructType([StructField(c, S) for c in STORE_COLUMNS]),
    "inventory": StructType([StructField(c, S) for c in PRODUCT_COLUMNS]),
    "sales_transactions": StructType(
        [StructField(c, S) for c in SALES_BUSINESS_COLUMNS]
        + [
            StructField("source_file", S),
            StructField("line_number", INT),
            StructField("exported_at", TimestampType()),
        ]
    ),
}

# Columns of each raw table that carry business content (lineage excluded).
RAW_BUSINESS_COLUMNS: dict[str, tuple[str, ...]] = {
    "store_locations": STORE_COLUMNS,
    "inventory": PRODUCT_COLUMNS,
    "sales_transactions": SALES_BUSINESS_COLUMNS,
}

# ---------------------------------------------------------------- model tables
_STORE_TYPES = tuple((c, S) for c in STORE_COLUMNS)
_PRODUCT_TYPES = (
    ("product_id", S),
    ("product_name", S),
    ("category", S),
    ("stock_on_hand", INT),
    ("reorder_level", INT),
    ("unit_cost", MONEY),
    ("supplier", S),
)
_SALES_TYPES = (
    ("transaction_id", S),
    ("txn_date", DateType()),
    ("store_id", S),
    ("product_id", S),
    ("quantity", INT),
    ("unit_price", MONEY),
    ("payment_method", S),
    ("channel", S),
    ("customer_type", S),
    ("flag_negative_quantity", BooleanType()),
)

STORE_WIDTHS = {"store_id": 10, "store_name": 100, "city": 50, "region": 50}
PRODUCT_WIDTHS = {"product_id": 10, "product_name": 150, "category": 50, "supplier": 100}
SALES_WIDTHS = {
    "transaction_id": 15,
    "store_id": 10,
    "product_id": 10,
    "payment_method": 20,
    "channel": 20,
    "customer_type": 20,
}

STG_STORE = TableContract("stg_store", _STORE_TYPES)
STG_PRODUCT = TableContract("stg_product", _PRODUCT_TYPES)
STG_SALES = TableContract("stg_sales", _SALES_TYPES, defaults={"flag_negative_quantity": False})

DIM_STORE = TableContract(
    "dim_store",
    _STORE_TYPES,
    required=("store_id", "store_name"),
    widths=STORE_WIDTHS,
    primary_key=("store_id",),
)
DIM_PRODUCT = TableContract(
    "dim_product",
    _PRODUCT_TYPES,
    required=("product_id",),
    widths=PRODUCT_WIDTHS,
    primary_key=("product_id",),
)
FACT_SALES = TableContract(
    "fact_sales",
    _SALES_TYPES,
    required=("transaction_id", "txn_date", "store_id", "product_id"),
    widths=SALES_WIDTHS,
    primary_key=("transaction_id",),
    foreign_keys={"store_id": "dim_store", "product_id": "dim_product"},
    defaults={"flag_negative_quantity": False},
)

STAGING_TABLES = (STG_STORE, STG_PRODUCT, STG_SALES)
MODEL_TABLES = (DIM_STORE, DIM_PRODUCT, FACT_SALES)
ALL_TABLES = STAGING_TABLES + MODEL_TABLES

# Clean sales keep the name of the export line they came from.
CLEAN_SALES_COLUMNS = ("source_file", "line_number") + tuple(n for n, _ in _SALES_TYPES)
