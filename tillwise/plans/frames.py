"""The chain of lazily built DataFrames from raw tables to the checked fact.

Jobs pick the frames they need. A frame is a plan, not data, so two jobs built from one
``RetailFrames`` share code, not work. Only the few keys that break a rule are stored
when the checked sales are first asked for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.contracts import CLEAN_SALES_COLUMNS, SALES_BUSINESS_COLUMNS
from tillwise.operators import model
from tillwise.operators.cleaning import normalize_keys
from tillwise.operators.heavy_keys import heavy_keys
from tillwise.operators.reports import usable_sales
from tillwise.plans import cleaning
from tillwise.session import join_path, new_run_dir, stored
from tillwise.sources.raw import read_raw


def checked_by_faults(
    clean: DataFrame, stores: DataFrame, products: DataFrame, sold: DataFrame, repeated_ids: DataFrame, heavy_products: DataFrame
) -> DataFrame:
    """``model.checked_sales`` with the faulty keys found and stored first.

    ``sold`` holds the product ids of the sales, repeats allowed. Repeated transaction ids and
    unknown products are few. Read from a table, their size is known when Spark plans the
    joins, so it sends them to the sales instead of shuffling every sale to its keys.
    """
    ids = sold.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    # Not an anti join: Spark would run that before removing repeats, on every sale.
    known = products.select("product_id", F.lit(True).alias("_known"))
    unknown = ids.join(known, "product_id", "left").where(F.col("_known").isNull()).select("product_id")
    return model.checked_sales(
        clean, stores, products, stored(repeated_ids, "repeated-ids"), heavy_products, stored(unknown, "unknown-products")
    )


class RetailFrames:
    """Raw, clean, dimension and fact DataFrames for the raw tables in ``folder``.

    A malformed line of a CSV export stops the job, unless ``skip_malformed`` is set by a
    caller that stores such lines itself.
    """

    def __init__(self, spark: SparkSession, folder: str, skip_malformed: bool = False):
        self.spark = spark
        self.folder = folder
        self.skip_malformed = skip_malformed

    # raw
    @cached_property
    def raw_stores(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "store_locations", self.skip_malformed)

    @cached_property
    def raw_inventory(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "inventory", self.skip_malformed)

    @cached_property
    def raw_sales(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "sales_transactions", self.skip_malformed)

    # clean
    @cached_property
    def clean_stores(self) -> DataFrame:
        return cleaning.clean_stores(self.raw_stores)

    @cached_property
    def clean_inventory(self) -> DataFrame:
        return cleaning.clean_inventory(self.raw_inventory)

    @cached_property
    def clean_sales_rows(self) -> DataFrame:
        """Clean sales with lineage, ``exported_at`` and ``copies``."""
        return cleaning.clean_sales_rows(self.raw_sales)

    @cached_property
    def clean_sales(self) -> DataFrame:
        return self.clean_sales_rows.select(*CLEAN_SALES_COLUMNS)

    @cached_property
    def sales_keys(self) -> DataFrame:
        """Clean store and product keys of all non-blank raw sales: as clean sales have them, without removing repeats."""
        rows = cleaning.nulled_sales(self.raw_sales).where(~F.col("blank"))
        return normalize_keys(rows.select("store_id", "product_id"), ["store_id"])

    @cached_property
    def heavy_products(self) -> DataFrame:
        """Products on a large share of all sales; reads one column of the raw rows."""
        return heavy_keys(self.sales_keys, "product_id")

    # dimensions
    @cached_property
    def dim_store(self) -> DataFrame:
        return model.distinct_dimension(self.clean_stores)

    @cached_property
    def dim_product(self) -> DataFrame:
        return model.resolve_dimension(self.clean_inventory)

    @cached_property
    def store_checked(self) -> DataFrame:
        return model.checked_stores(self.dim_store)

    @cached_property
    def product_checked(self) -> DataFrame:
        return model.checked_products(self.dim_product)

    @cached_property
    def accepted_stores(self) -> DataFrame:
        return model.accepted(self.store_checked)

    @cached_property
    def accepted_products(self) -> DataFrame:
        return model.accepted(self.product_checked)

    @cached_property
    def stored_clean_sales(self) -> DataFrame:
        """Clean sales written once as a table under the shared folder and read back.

        Jobs that write the model read the clean rows several times (rows, repeated
        ids, rejects with lineage); reading a stored copy replaces repeated scans and
        de-duplicating shuffles of the raw sales, and cuts the lineage.
        """
        path = join_path(new_run_dir(self.spark, "clean-sales"), "clean_sales")
        self.clean_sales.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def repeated_transaction_ids(self) -> DataFrame:
        """Transaction ids on two or more clean sales rows, found from the raw rows.

        Reading the raw rows again costs a column scan and a shuffle of one small row
        per id, instead of a second de-duplication of every row.
        """
        rows = cleaning.nulled_sales(self.raw_sales).where(~F.col("blank"))
        return model.conflicting_keys(rows, "transaction_id", list(SALES_BUSINESS_COLUMNS), "_dup_id")

    # fact
    @cached_property
    def sales_checked(self) -> DataFrame:
        """Clean sales (with lineage) and the reasons each breaks the model rules."""
        return checked_by_faults(
            self.clean_sales, self.accepted_stores, self.accepted_products, self.sales_keys, self.repeated_transaction_ids, self.heavy_products
        )

    @cached_property
    def fact(self) -> DataFrame:
        return model.fact_rows(self.sales_checked)

    @cached_property
    def rejects(self) -> DataFrame:
        return model.rejected(self.sales_checked).select("source_file", "line_number", "transaction_id", "reasons")

    @cached_property
    def usable(self) -> DataFrame:
        return usable_sales(self.fact)


def frames(spark: SparkSession, folder: str) -> RetailFrames:
    return RetailFrames(spark, folder)
