"""Model checks as jobs: key, column and reference violations, the fact and its rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.contracts import DIM_PRODUCT, DIM_STORE, FACT_SALES
from tillwise.operators import model, validation
from tillwise.operators.outcomes import line_outcomes
from tillwise.plans import cleaning
from tillwise.plans.frames import RetailFrames, checked_by_faults
from tillwise.session import stored


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales that pass every model rule (quarantine mode: the rest are rejects)."""
    return RetailFrames(spark, folder).fact


def fact_rejects_with_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean sales row kept out of the fact, with all the reasons that apply."""
    return RetailFrames(spark, folder).rejects


def sales_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every line of the sales exports, from blank line to counted revenue."""
    f = RetailFrames(spark, folder)
    distinct = stored(cleaning.distinct_sales(f.raw_sales), "distinct-sales")
    clean = cleaning.standardise_sales(distinct)
    repeated = model.repeated_keys(distinct, "transaction_id", "_dup_id")
    checked = checked_by_faults(clean, f.accepted_stores, f.accepted_products, distinct, repeated, f.heavy_products)
    return line_outcomes(cleaning.nulled_sales(f.raw_sales), distinct, checked)


def excluded_sales_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales rows with a non-NULL store or product key that no dimension row holds."""
    f = RetailFrames(spark, folder)
    return model.excluded_count(f.clean_sales, f.dim_store, f.dim_product)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated primary keys in both dimensions and the fact candidates."""
    f = RetailFrames(spark, folder)
    return (
        validation.check_primary_key(f.dim_store, "store_id", "dim_store")
        .unionByName(validation.check_primary_key(f.dim_product, "product_id", "dim_product"))
        .unionByName(validation.check_primary_key(f.clean_sales, "transaction_id", "fact_sales"))
    )


def column_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in required columns and over-long text, per table, column and kind."""
    f = RetailFrames(spark, folder)
    return (
        validation.check_columns(f.dim_store, DIM_STORE)
        .unionByName(validation.check_columns(f.dim_product, DIM_PRODUCT))
        .unionByName(validation.check_columns(f.clean_sales, FACT_SALES))
    )


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fact candidates whose non-NULL store or product key matches no dimension row."""
    f = RetailFrames(spark, folder)
    found = validation.check_foreign_keys(
        f.clean_sales, {"store_id": f.dim_store, "product_id": f.dim_product}, ["source_file", "line_number", "transaction_id"]
    )
    return found.select("source_file", "line_number", "fk_column", "transaction_id", "key_value")


def _orphans(spark: SparkSession, folder: str, key: str) -> DataFrame:
    f = RetailFrames(spark, folder)
    dim = f.dim_store if key == "store_id" else f.dim_product
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return f.clean_sales.join(keys, key, "left_anti").select("source_file", "line_number", "transaction_id", key)


def staging_store_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales whose store id is NULL or has no store dimension row."""
    return _orphans(spark, folder, "store_id")


def staging_product_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sales whose product id is NULL or has no product dimension row."""
    return _orphans(spark, folder, "product_id")
