"""Cleaning of the three raw exports into typed, standardised tables.

Stores and inventory keep one row per raw row. Sales drop blank rows, then exact
repeats (first landed copy kept), then are typed and standardised. The sales cleaning
shuffles a hash of each row, and whole rows only where they may repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.contracts import (
    CLEAN_SALES_COLUMNS,
    LANDING_ORDER,
    PRODUCT_COLUMNS,
    SALES_BUSINESS_COLUMNS,
    STG_SALES,
    STORE_COLUMNS,
)
from tillwise.functions.numbers import sign_of_text
from tillwise.operators.cleaning import (
    all_null,
    coerce_int,
    coerce_money,
    first_copies,
    flag_negative,
    map_values,
    normalize_keys,
    normalize_labels,
    nullify_tokens,
    parse_dates,
)
from tillwise.operators.repeats import repeat_marks, split_by_marks
from tillwise.session import stored

LABEL_COLUMNS = ("payment_method", "channel", "customer_type")
# Whole-value fixes applied after title case: the wallet brand is spelt GCash.
PAYMENT_FIXES = {"Gcash": "GCash"}


def clean_stores(raw: DataFrame) -> DataFrame:
    """Markers become NULL, store ids are upper-cased (not trimmed); one row per raw row."""
    return (
        raw.select(*STORE_COLUMNS)
        .transform(nullify_tokens, STORE_COLUMNS)
        .transform(normalize_keys, ["store_id"])
    )


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Markers become NULL, category is title-cased, numbers are typed; repeated rows stay."""
    return (
        raw.select(*PRODUCT_COLUMNS)
        .transform(nullify_tokens, PRODUCT_COLUMNS)
        .transform(normalize_labels, ["category"])
        .transform(coerce_int, ["stock_on_hand", "reorder_level"])
        .transform(coerce_money, ["unit_cost"])
    )


def nulled_sales(raw: DataFrame) -> DataFrame:
    """Raw sales with markers made NULL and a ``blank`` marker column."""
    df = nullify_tokens(raw, SALES_BUSINESS_COLUMNS)
    return df.withColumn("blank", all_null(SALES_BUSINESS_COLUMNS))


def distinct_sales(raw: DataFrame) -> DataFrame:
    """One row per distinct non-blank business row, with its first landed copy and ``copies``.

    The business columns are still raw text (markers made NULL). Only rows that may have a
    repeat are shuffled; which ones these are is found first and stored.
    """
    df = nulled_sales(raw).where(~F.col("blank"))
    columns, order = list(SALES_BUSINESS_COLUMNS), list(LANDING_ORDER)
    single, others = split_by_marks(df, columns, stored(repeat_marks(df, columns), "repeated-rows"))
    return single.select(*columns, *order, F.lit(1).cast("long").alias("copies")).unionByName(first_copies(others, columns, order))


def standardise_sales(df: DataFrame) -> DataFrame:
    """Type and standardise de-duplicated sales rows; other columns (lineage) pass through.

    The negative flag reads the exact (unrounded) quantity, so ``-0.4`` is flagged
    although it rounds to 0.
    """
    lineage = [c for c in df.columns if c not in SALES_BUSINESS_COLUMNS]
    out = (
        df.transform(flag_negative, "quantity", "flag_negative_quantity", sign_of_text(F.col("quantity")))
        .transform(parse_dates, "date", "txn_date")
        .transform(normalize_keys, ["store_id"])
        .transform(coerce_int, ["quantity"])
        .transform(coerce_money, ["unit_price"])
        .transform(normalize_labels, list(LABEL_COLUMNS))
        .transform(map_values, "payment_method", PAYMENT_FIXES)
    )
    return out.select(*lineage, *[c for c in STG_SALES.column_names])


def clean_sales_rows(raw: DataFrame) -> DataFrame:
    """Clean sales with their lineage (source_file, line_number, exported_at) and ``copies``."""
    return standardise_sales(distinct_sales(raw))


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean sales export: the contract's columns, named by source file and line."""
    return clean_sales_rows(raw).select(*CLEAN_SALES_COLUMNS)
