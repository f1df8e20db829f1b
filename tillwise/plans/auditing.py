"""Cleaning and audit jobs: clean tables, ledgers, null counts, variants and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.contracts import LANDING_ORDER, PRODUCT_COLUMNS, SALES_BUSINESS_COLUMNS
from tillwise.functions.numbers import sign_of_text
from tillwise.functions.text import null_if_marker, title_case
from tillwise.operators import audit, column_rules, near_names, validation
from tillwise.operators.cleaning import first_copies
from tillwise.operators.profile import approx_distinct_profile as profile_columns
from tillwise.plans import cleaning
from tillwise.plans.frames import RetailFrames
from tillwise.sources.raw import intake_report

SALES_CLEAN_VALUE_COLUMNS = [
    "transaction_id",
    "txn_date",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "payment_method",
    "channel",
    "customer_type",
]


def clean_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """The clean store list: markers NULL, store ids upper-cased; one row per raw row."""
    return RetailFrames(spark, folder).clean_stores


def clean_inventory_export(spark: SparkSession, folder: str) -> DataFrame:
    """The clean inventory: markers NULL, categories title-cased, numbers typed; repeats kept."""
    return RetailFrames(spark, folder).clean_inventory


def clean_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales: blank and repeated lines dropped, dates parsed, keys and labels standardised."""
    return RetailFrames(spark, folder).clean_sales


def build_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of the clean store list."""
    return RetailFrames(spark, folder).dim_store


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product id; each other column is its maximum over the product's rows."""
    return RetailFrames(spark, folder).dim_product


def sales_cleaning_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """What cleaning did with the raw sales rows of ``folder``, in one row."""
    return cleaning_ledger(RetailFrames(spark, folder))


def cleaning_ledger(f: RetailFrames) -> DataFrame:
    """Every raw sales row accounted for: blank, duplicate, kept and kept-but-negative.

    One scan and one aggregate: blank rows group together like any other row, so the
    de-duplicating aggregate also counts them, and the ledger is a sum over its groups.
    """
    nulled = cleaning.nulled_sales(f.raw_sales)
    groups = first_copies(nulled, [*SALES_BUSINESS_COLUMNS, "blank"], list(LANDING_ORDER))
    negative = F.coalesce(sign_of_text(F.col("quantity")) < 0, F.lit(False))
    blank = F.col("blank")
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(blank, F.col("copies"))), F.lit(0)).cast("bigint").alias("blank_rows"),
        F.coalesce(F.sum(F.when(~blank, F.col("copies") - 1)), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(~blank).cast("bigint").alias("clean_rows"),
        F.count_if(~blank & negative).cast("bigint").alias("negative_rows"),
    )


def export_file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows read, blank, dropped as repeats, and kept."""
    f = RetailFrames(spark, folder)
    nulled = cleaning.nulled_sales(f.raw_sales)
    per_file = nulled.groupBy("source_file").agg(
        F.min("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("blank").cast("bigint").alias("blank_rows"),
    )
    kept = (
        cleaning.distinct_sales(f.raw_sales)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("clean_rows"))
    )
    return per_file.join(kept, "source_file", "left").select(
        "source_file",
        "exported_at",
        "raw_rows",
        "blank_rows",
        (F.col("raw_rows") - F.col("blank_rows") - F.coalesce("clean_rows", F.lit(0))).alias("duplicate_rows"),
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
    )


def inventory_duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean inventory row whose product id is on more than one row."""
    return audit.duplicate_key_rows(RetailFrames(spark, folder).clean_inventory, "product_id")


def store_duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean store row whose store id is on more than one row."""
    return audit.duplicate_key_rows(RetailFrames(spark, folder).clean_stores, "store_id")


def inventory_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the clean inventory."""
    return audit.null_counts(RetailFrames(spark, folder).clean_inventory, PRODUCT_COLUMNS)


def sales_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the clean sales, after blank and repeat removal."""
    return audit.null_counts(RetailFrames(spark, folder).clean_sales, SALES_CLEAN_VALUE_COLUMNS)


def cross_table_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store and product keys used by clean sales that the clean store list or inventory lacks."""
    f = RetailFrames(spark, folder)
    return audit.orphan_keys(f.sales_keys, f.clean_stores, "store_id").unionByName(
        audit.orphan_keys(f.sales_keys, f.clean_inventory, "product_id")
    )


def inventory_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns on which rows of one product id disagree."""
    others = [c for c in PRODUCT_COLUMNS if c != "product_id"]
    return audit.key_conflicts(RetailFrames(spark, folder).clean_inventory, "product_id", others)


def category_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Which raw category spellings collapse into each clean label."""
    raw = RetailFrames(spark, folder).raw_inventory
    return audit.label_variants(raw, "category", title_case(null_if_marker(F.col("category"))))


def sales_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Which raw spellings of payment method, channel and customer type give each clean label.

    The raw text is that of the copy each clean row keeps (the first landed one).
    """
    f = RetailFrames(spark, folder)
    labels = ["payment_method", "channel", "customer_type"]
    raw = f.raw_sales.select(
        *SALES_BUSINESS_COLUMNS, *LANDING_ORDER, *[F.col(c).alias(f"raw_{c}") for c in labels]
    )
    nulled = cleaning.nulled_sales(raw).where(~F.col("blank"))
    kept = first_copies(nulled, list(SALES_BUSINESS_COLUMNS), [*LANDING_ORDER, *[f"raw_{c}" for c in labels]])
    clean = cleaning.standardise_sales(kept)
    stacked = clean.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("clean_label"), F.col(f"raw_{c}").alias("raw_value"))
                    for c in labels
                ]
            )
        ).alias("_v")
    )
    return stacked.groupBy("_v.column_name", "_v.clean_label", "_v.raw_value").agg(F.count(F.lit(1)).alias("row_count"))


def sales_date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which date formats occur in the surviving sales rows, and how often."""
    return audit.date_format_profile(cleaning.distinct_sales(RetailFrames(spark, folder).raw_sales), "date")


def supplier_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier spellings that differ only in case, surrounding space or a final full stop."""
    return audit.supplier_variants(RetailFrames(spark, folder).clean_inventory)


def near_matching_names(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier and product names that are probably misspellings of each other."""
    return near_names.near_matching_names(RetailFrames(spark, folder).clean_inventory, ["supplier", "product_name"])


def inventory_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which inventory columns fix the value of others, exactly or almost."""
    return column_rules.column_rules(RetailFrames(spark, folder).clean_inventory)


def store_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct store ids sharing a store name and city (merged by the store report)."""
    return audit.namesakes(RetailFrames(spark, folder).dim_store)


def transaction_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids that label different clean sales, and the columns that differ."""
    cols = [c for c in SALES_CLEAN_VALUE_COLUMNS if c != "transaction_id"] + ["flag_negative_quantity"]
    return audit.id_reuse(RetailFrames(spark, folder).clean_sales, "transaction_id", cols)


def case_variant_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows that are identical once cleaned but survived repeat removal by raw spelling."""
    f = RetailFrames(spark, folder)
    cols = [*SALES_CLEAN_VALUE_COLUMNS, "flag_negative_quantity"]
    groups = audit.repeated_groups(f.clean_sales_rows, cols, list(LANDING_ORDER), {})
    return groups.select(
        F.col("_first.source_file").alias("first_source_file"),
        F.col("_first.line_number").alias("first_line_number"),
        "transaction_id",
        "copies",
    )


def duplicate_resend_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales row that arrived more than once: copies, files and hours between first and last."""
    f = RetailFrames(spark, folder)
    nulled = cleaning.nulled_sales(f.raw_sales).where(~F.col("blank"))
    groups = audit.repeated_groups(
        nulled,
        list(SALES_BUSINESS_COLUMNS),
        list(LANDING_ORDER),
        {
            "files": F.count_distinct("source_file"),
            "_last": F.max("exported_at"),
        },
    )
    spread = F.floor(
        (F.unix_micros(F.col("_last")) - F.unix_micros(F.col("_first.exported_at"))) / F.lit(3600 * 1_000_000)
    )
    return groups.select(
        F.col("_first.source_file").alias("first_source_file"),
        F.col("_first.line_number").alias("first_line_number"),
        "transaction_id",
        "copies",
        "files",
        spread.cast("bigint").alias("spread_hours"),
    )


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on two or more staged sales rows, with counts (NULL ids one group)."""
    return validation.duplicate_keys(RetailFrames(spark, folder).clean_sales, ["transaction_id"])


def late_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: sales that landed more than a day after the sale date, and the longest delay."""
    rows = RetailFrames(spark, folder).clean_sales_rows.where(
        F.col("txn_date").isNotNull() & F.col("store_id").isNotNull()
    )
    landed_utc = F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int"))
    delay = F.datediff(landed_utc, F.col("txn_date"))
    per_store = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 1).cast("bigint").alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )
    return per_store.where(F.col("late_rows") > 0)


def raw_export_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and blank rows per raw export; an export that lacks a declared column stops the job."""
    return intake_report(spark, folder, ("store_locations", "inventory", "sales_transactions"))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values and exact non-NULL counts per clean sales column."""
    return profile_columns(RetailFrames(spark, folder).clean_sales, SALES_CLEAN_VALUE_COLUMNS)


def lookup_inventory_rows(spark: SparkSession, folder: str, product_ids: DataFrame | None = None) -> DataFrame:
    """Raw inventory rows for a list of product ids (by default, ids on two or more rows)."""
    raw = RetailFrames(spark, folder).raw_inventory
    if product_ids is None:
        product_ids = raw.groupBy("product_id").count().where(F.col("count") > 1).select("product_id")
    return validation.lookup_rows(raw, "product_id", product_ids)
