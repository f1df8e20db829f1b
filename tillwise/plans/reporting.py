"""Report jobs over the checked model: revenue, data quality and headline figures.

Each job takes ``(spark, folder)`` and rebuilds the model lazily from the raw
tables in ``folder``; the publish jobs in ``plans.publishing`` run the same
reports on published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import reports
from tillwise.operators.audit import key_conflicts
from tillwise.plans.frames import RetailFrames
from tillwise.session import stored


def usable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that count toward revenue, with line revenue."""
    return RetailFrames(spark, folder).usable


def revenue_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, count and average sale per store name and city, highest revenue first."""
    f = RetailFrames(spark, folder)
    return reports.revenue_by_store(f.usable, f.accepted_stores)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and count per product category, highest revenue first."""
    f = RetailFrames(spark, folder)
    return reports.revenue_by_category(f.usable, f.accepted_products)


def margin_by_store_category(spark: SparkSession, folder: str) -> DataFrame:
    """What each store earns on each category after the cost of goods, and its sales below cost."""
    f = RetailFrames(spark, folder)
    return reports.margin_by_store_category(f.usable, f.accepted_products)


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and count per sales channel."""
    return reports.revenue_by_channel(RetailFrames(spark, folder).usable)


def negative_quantity_review(spark: SparkSession, folder: str) -> DataFrame:
    """Sales flagged for a negative quantity, for a client decision, in date order."""
    return reports.negative_quantity_review(RetailFrames(spark, folder).fact)


def low_stock_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose known stock is at or below their reorder level, lowest first."""
    return reports.low_stock(RetailFrames(spark, folder).accepted_products)


def unusable_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose revenue cannot be computed."""
    return reports.unusable_count(RetailFrames(spark, folder).fact)


def incomplete_sales_list(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows missing quantity or price."""
    return reports.incomplete_sales(RetailFrames(spark, folder).fact)


def sales_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Total usable revenue, fact and usable counts, negative and incomplete counts."""
    return reports.sales_overview(RetailFrames(spark, folder).fact)


def store_revenue_rank_share(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by revenue, volume and average sale, with revenue share."""
    return reports.store_rank_share(revenue_by_store(spark, folder))


def category_revenue_rank_share(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by revenue and volume, with revenue and cumulative share."""
    return reports.category_rank_share(revenue_by_category(spark, folder))


def channel_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of usable transactions and revenue, and its average sale."""
    return reports.channel_share(RetailFrames(spark, folder).usable)


def incomplete_rate_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, fact rows lacking quantity or price: where the capture gap is."""
    return reports.incomplete_by_store(RetailFrames(spark, folder).fact)


def incomplete_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale month and channel, fact rows lacking quantity or price."""
    return reports.incomplete_by_month(RetailFrames(spark, folder).fact)


def negative_quantity_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-quantity sales summarised per store."""
    return reports.negative_by_store(negative_quantity_review(spark, folder))


def missing_customer_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often customer type is missing per store and channel; never defaulted."""
    return reports.customer_type_profile(RetailFrames(spark, folder).fact)


def sales_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest sale date in the fact."""
    return reports.date_range(RetailFrames(spark, folder).fact)


def data_quality_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every negative-quantity sale, incomplete sale and low-stock product in one list."""
    f = RetailFrames(spark, folder)
    return reports.data_quality_items(
        reports.negative_quantity_review(f.fact), reports.incomplete_sales(f.fact), reports.low_stock(f.accepted_products)
    )


def low_stock_with_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Low-stock products, marked provisional when inventory rows disagree on their stock."""
    f = RetailFrames(spark, folder)
    low = reports.low_stock(f.accepted_products)
    conflicts = (
        key_conflicts(f.clean_inventory, "product_id", ["stock_on_hand"])
        .select("product_id", F.lit(True).alias("_conflict"))
    )
    return (
        low.join(conflicts, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "stock_on_hand",
            "reorder_level",
            F.coalesce("_conflict", F.lit(False)).alias("provisional"),
        )
        .orderBy("stock_on_hand", "product_id")
    )


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category over usable sales."""
    f = RetailFrames(spark, folder)
    joined = f.usable.select("product_id", "unit_price").join(f.accepted_products.select("product_id", "category"), "product_id")
    return reports.price_quantiles(joined)


def reconcile_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the store, category and channel reports add up to the same usable totals."""
    f = RetailFrames(spark, folder)
    usable = stored(f.usable.select("store_id", "product_id", "channel", "line_revenue"), "usable")  # read four times

    def figures(df: DataFrame, prefix: str, count: F.Column, revenue: F.Column) -> DataFrame:
        return df.agg(count.cast("bigint").alias("n"), revenue.cast(reports.REVENUE).alias("r")).select(
            F.lit(prefix).alias("source"), "n", "r"
        )

    n_rows, revenue = F.count(F.lit(1)), F.coalesce(F.sum("line_revenue"), F.lit(0))
    n_sum, r_sum = F.coalesce(F.sum("transaction_count"), F.lit(0)), F.coalesce(F.sum("gross_revenue"), F.lit(0))
    parts = (
        figures(usable, "usable", n_rows, revenue)
        .unionByName(figures(reports.revenue_by_store(usable, f.accepted_stores), "store", n_sum, r_sum))
        .unionByName(figures(reports.revenue_by_category(usable, f.accepted_products), "category", n_sum, r_sum))
        .unionByName(figures(reports.revenue_by_channel(usable), "channel", n_sum, r_sum))
    )
    # four one-row results folded into one row by a single aggregate
    pick = {}
    for prefix in ("usable", "store", "category", "channel"):
        pick[f"{prefix}_transactions"] = F.max(F.when(F.col("source") == prefix, F.col("n")))
        pick[f"{prefix}_revenue"] = F.max(F.when(F.col("source") == prefix, F.col("r")))
    row = parts.agg(*[v.alias(k) for k, v in pick.items()])
    agree = (
        (F.col("usable_transactions") == F.col("store_transactions"))
        & (F.col("usable_transactions") == F.col("category_transactions"))
        & (F.col("usable_transactions") == F.col("channel_transactions"))
        & (F.col("usable_revenue") == F.col("store_revenue"))
        & (F.col("usable_revenue") == F.col("category_revenue"))
        & (F.col("usable_revenue") == F.col("channel_revenue"))
    )
    return row.select(
        "usable_transactions",
        "usable_revenue",
        "store_transactions",
        "category_transactions",
        "channel_transactions",
        "store_revenue",
        "category_revenue",
        "channel_revenue",
        agree.alias("totals_agree"),
    )


def orphan_product_sales_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per product sold but missing from the product dimension: sales, stores, blocked revenue."""
    f = RetailFrames(spark, folder)
    known = f.dim_product.select("product_id")
    orphans = f.clean_sales.where(F.col("product_id").isNotNull()).join(known, "product_id", "left_anti")
    usable = reports.usable_condition()
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count_distinct("store_id").alias("stores"),
        F.coalesce(F.sum(F.when(usable, reports.line_revenue())), F.lit(0)).cast(reports.REVENUE).alias("blocked_revenue"),
    )


def overview_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The overview page in one table: headline figures, then revenue by store and by category.

    All three sections come from one model build, so they always agree. ``section`` is
    'headline', 'store' or 'category'; ``label`` names the store (name and city) or
    category; ``measure`` names a headline figure.
    """
    f = RetailFrames(spark, folder)
    fact = stored(f.fact.select("store_id", "product_id", "quantity", "unit_price", "flag_negative_quantity"), "fact")  # read three times
    usable = fact.where(reports.usable_condition()).withColumn("line_revenue", reports.line_revenue())
    head = reports.sales_overview(fact)
    headline = head.select(
        F.lit("headline").alias("section"),
        F.lit(None).cast("string").alias("label"),
        F.col("total_transactions").alias("transaction_count"),
        F.col("usable_transactions"),
        F.col("total_revenue").alias("gross_revenue"),
        F.col("incomplete_share"),
    )
    store = reports.revenue_by_store(usable, f.accepted_stores).select(
        F.lit("store").alias("section"),
        F.concat_ws(", ", "store_name", "city").alias("label"),
        "transaction_count",
        F.col("transaction_count").alias("usable_transactions"),
        "gross_revenue",
        F.lit(None).cast("double").alias("incomplete_share"),
    )
    category = reports.revenue_by_category(usable, f.accepted_products).select(
        F.lit("category").alias("section"),
        F.col("category").alias("label"),
        "transaction_count",
        F.col("transaction_count").alias("usable_transactions"),
        "gross_revenue",
        F.lit(None).cast("double").alias("incomplete_share"),
    )
    return headline.unionByName(store).unionByName(category)
