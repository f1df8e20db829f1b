"""Report operators over the published fact and dimensions.

Revenue is exact decimal arithmetic: quantity times unit price, summed as
decimal(38,2). Averages round half up to two places. Ties in ordered reports are
broken by key so that output order is deterministic.

Ranks and shares are computed on aggregated report rows (one per store, category
or channel), never on sales rows, so their single-partition windows see at most a
few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

REVENUE = DecimalType(38, 2)


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "unit_price") -> Column:
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast(DecimalType(10, 0)) * p).cast(REVENUE)


def usable_condition() -> Column:
    return (~F.col("flag_negative_quantity")) & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()


def incomplete_condition() -> Column:
    return F.col("quantity").isNull() | F.col("unit_price").isNull()


def usable_sales(fact: DataFrame) -> DataFrame:
    """Fact rows that count toward revenue, with their exact line revenue."""
    return fact.where(usable_condition()).select(
        "transaction_id",
        "txn_date",
        "store_id",
        "product_id",
        "channel",
        "quantity",
        "unit_price",
        line_revenue().alias("line_revenue"),
    )


def sales_detail(fact: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact row with its store, its product and its revenue (NULL unless it counts toward revenue)."""
    stores = stores.select("store_id", "store_name", "city", "region")
    products = products.select("product_id", "product_name", "category", "unit_cost", "supplier")
    revenue = F.when(usable_condition(), line_revenue()).alias("line_revenue")
    joined = fact.join(stores, "store_id", "left").join(products, "product_id", "left")
    return joined.select(*fact.columns, *stores.columns[1:], *products.columns[1:], revenue)


def _sum_revenue(c: str = "line_revenue") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE)


def _avg_revenue(c: str = "line_revenue") -> Column:
    """The mean in cents, rounded half up once: whole numbers of half cents leave nothing to round before."""
    cents, n = (F.abs(F.sum(c)) * 100).cast("decimal(38,0)"), F.count(c).cast("decimal(20,0)")
    doubled = 2 * cents + n
    whole = (doubled - doubled % (2 * n)) / (2 * n)
    return (F.signum(F.sum(c)).cast("decimal(1,0)") * whole.cast("decimal(34,0)") / 100).cast(REVENUE)


def revenue_by_store(usable: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, count and average sale per store name and city, highest revenue first.

    Stores that share a name and city merge into one row; a NULL city is its own group.
    """
    joined = usable.select("store_id", "line_revenue").join(
        stores.select("store_id", "store_name", "city"), "store_id"
    )
    return (
        joined.groupBy("store_name", "city")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            _sum_revenue().alias("gross_revenue"),
            _avg_revenue().alias("avg_transaction_value"),
        )
        .orderBy(F.desc("gross_revenue"), F.asc_nulls_last("store_name"), F.asc_nulls_last("city"))
    )


def revenue_by_category(usable: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and count per product category (NULL its own group), highest revenue first."""
    joined = usable.select("product_id", "line_revenue").join(products.select("product_id", "category"), "product_id")
    return (
        joined.groupBy("category")
        .agg(F.count(F.lit(1)).alias("transaction_count"), _sum_revenue().alias("gross_revenue"))
        .orderBy(F.desc("gross_revenue"), F.asc_nulls_last("category"))
    )


def margin_by_store_category(usable: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods and margin per store and category (NULL its own group), at present unit costs.

    Revenue of products without a known cost is stated apart and left out of cost and margin.
    Sales are first summed per store, product and price, so a best-seller brings few rows to the join.
    """
    sold = usable.groupBy("store_id", "product_id", "unit_price").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").cast("decimal(20,0)").alias("units"), F.sum("line_revenue").alias("revenue")
    )
    joined = sold.join(products.select("product_id", "category", "unit_cost"), "product_id")
    costed, revenue, cost = F.col("unit_cost").isNotNull(), F.col("revenue"), F.col("units") * F.col("unit_cost")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(REVENUE)
    sums = joined.groupBy("store_id", "category").agg(
        F.sum("n").alias("transaction_count"),
        total(revenue).alias("gross_revenue"),
        total(F.when(~costed, revenue)).alias("uncosted_revenue"),
        total(F.when(costed, revenue)).alias("costed_revenue"),
        total(cost).alias("cost"),
        F.coalesce(F.sum(F.when(F.col("unit_price") < F.col("unit_cost"), F.col("n"))), F.lit(0)).cast("long").alias("below_cost"),
    )
    margin, of = (F.col("costed_revenue") - F.col("cost")).cast(REVENUE), F.col("costed_revenue")
    share = F.when(of != 0, margin.cast("double") / of.cast("double"))
    return sums.select(
        "store_id", "category", "transaction_count", "gross_revenue", "uncosted_revenue", "cost", margin.alias("margin"), share.alias("margin_share"), "below_cost"
    )


def revenue_by_channel(usable: DataFrame) -> DataFrame:
    """Revenue and count per sales channel of the sale (NULL its own group)."""
    return usable.groupBy("channel").agg(
        F.count(F.lit(1)).alias("transaction_count"), _sum_revenue().alias("gross_revenue")
    )


def negative_quantity_review(fact: DataFrame) -> DataFrame:
    """Sales flagged for a negative quantity, in date order, whether or not the price is known."""
    return (
        fact.where(F.col("flag_negative_quantity"))
        .select("transaction_id", "txn_date", "store_id", "product_id", "quantity")
        .orderBy("txn_date", "transaction_id")
    )


def low_stock(products: DataFrame) -> DataFrame:
    """Products whose known stock is at or below the reorder level, lowest stock first."""
    return (
        products.where(
            F.col("stock_on_hand").isNotNull()
            & F.col("reorder_level").isNotNull()
            & (F.col("stock_on_hand") <= F.col("reorder_level"))
        )
        .select("product_id", "product_name", "stock_on_hand", "reorder_level")
        .orderBy("stock_on_hand", "product_id")
    )


def unusable_count(fact: DataFrame) -> DataFrame:
    """Fact rows with quantity or price missing, whatever the negative flag."""
    return fact.agg(F.count_if(incomplete_condition()).cast("bigint").alias("unusable_rows"))


def incomplete_sales(fact: DataFrame) -> DataFrame:
    """The fact rows that ``unusable_count`` counts, with which value is missing."""
    return fact.where(incomplete_condition()).select(
        "transaction_id",
        "txn_date",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        F.col("quantity").isNull().alias("missing_quantity"),
        F.col("unit_price").isNull().alias("missing_price"),
    )


def sales_overview(fact: DataFrame) -> DataFrame:
    """Headline figures in one pass over the fact."""
    usable = usable_condition()
    revenue = F.when(usable, line_revenue())
    return fact.agg(
        _sum_revenue_expr(revenue).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(usable).cast("bigint").alias("usable_transactions"),
        F.count_if(F.col("flag_negative_quantity")).cast("bigint").alias("negative_transactions"),
        F.count_if(incomplete_condition()).cast("bigint").alias("incomplete_transactions"),
    ).withColumn(
        "incomplete_share",
        F.when(
            F.col("total_transactions") > 0,
            F.col("incomplete_transactions").cast("double") / F.col("total_transactions").cast("double"),
        ),
    )


def _sum_revenue_expr(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE)


def _share(c: str) -> Column:
    total = F.sum(c).over(Window.partitionBy())
    return F.when(total != 0, F.col(c).cast("double") / total.cast("double"))


def store_rank_share(by_store: DataFrame) -> DataFrame:
    """Rank store rows by revenue, volume and average sale, with each one's revenue share."""
    w = Window.partitionBy()
    return by_store.select(
        "store_name",
        "city",
        "transaction_count",
        "gross_revenue",
        F.rank().over(w.orderBy(F.desc("gross_revenue"))).alias("revenue_rank"),
        F.rank().over(w.orderBy(F.desc("transaction_count"))).alias("volume_rank"),
        F.rank().over(w.orderBy(F.desc("avg_transaction_value"))).alias("avg_rank"),
        _share("gross_revenue").alias("revenue_share"),
    )


def category_rank_share(by_category: DataFrame) -> DataFrame:
    """Rank categories by revenue and volume, with revenue share and cumulative share."""
    w = Window.partitionBy()
    ranked = by_category.select(
        "category",
        "gross_revenue",
        F.rank().over(w.orderBy(F.desc("gross_revenue"))).alias("revenue_rank"),
        F.rank().over(w.orderBy(F.desc("transaction_count"))).alias("volume_rank"),
        _share("gross_revenue").alias("revenue_share"),
    )
    cumulative = F.sum("revenue_share").over(
        w.orderBy("revenue_rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranked.withColumn("cumulative_share", cumulative)


def channel_share(usable: DataFrame) -> DataFrame:
    """Each channel's share of usable transactions and revenue, with its average sale."""
    by_channel = usable.groupBy("channel").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        _sum_revenue().alias("gross_revenue"),
        _avg_revenue().alias("avg_transaction_value"),
    )
    return by_channel.select(
        "channel",
        "transaction_count",
        "gross_revenue",
        _share("transaction_count").alias("volume_share"),
        _share("gross_revenue").alias("revenue_share"),
        "avg_transaction_value",
    )


def incomplete_by_store(fact: DataFrame) -> DataFrame:
    """Per store: fact rows, rows missing quantity, price, either, and the incomplete share."""
    return fact.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col("quantity").isNull()).cast("bigint").alias("missing_quantity"),
        F.count_if(F.col("unit_price").isNull()).cast("bigint").alias("missing_price"),
        F.count_if(incomplete_condition()).cast("bigint").alias("incomplete"),
    ).withColumn("incomplete_share", F.col("incomplete").cast("double") / F.col("transaction_count").cast("double"))


def incomplete_by_month(fact: DataFrame) -> DataFrame:
    """Per sale month and channel: fact rows, incomplete rows and their share."""
    return fact.groupBy(F.trunc("txn_date", "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(incomplete_condition()).cast("bigint").alias("incomplete"),
    ).withColumn("incomplete_share", F.col("incomplete").cast("double") / F.col("transaction_count").cast("double"))


def negative_by_store(review: DataFrame) -> DataFrame:
    """Per store: flagged rows, units (negative), distinct products, first and last date."""
    return review.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("flagged_rows"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("product_id").alias("products"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def customer_type_profile(fact: DataFrame) -> DataFrame:
    """Per store and channel: members, walk-ins, unknown (NULL) and other customer types."""
    ct = F.col("customer_type")
    return fact.groupBy("store_id", "channel").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(ct == "Member").cast("bigint").alias("members"),
        F.count_if(ct == "Walk-In").cast("bigint").alias("walk_ins"),
        F.count_if(ct.isNull()).cast("bigint").alias("unknown"),
        F.count_if(ct.isNotNull() & ~ct.isin("Member", "Walk-In")).cast("bigint").alias("other"),
    )


def data_quality_items(review: DataFrame, incomplete: DataFrame, low: DataFrame) -> DataFrame:
    """One list of every negative-quantity sale, incomplete sale and low-stock product."""
    return (
        review.select(F.lit("negative_quantity").alias("issue"), F.col("transaction_id").alias("item_id"))
        .unionByName(incomplete.select(F.lit("incomplete").alias("issue"), F.col("transaction_id").alias("item_id")))
        .unionByName(low.select(F.lit("low_stock").alias("issue"), F.col("product_id").alias("item_id")))
    )


def date_range(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("txn_date").alias("min_date"), F.max("txn_date").alias("max_date"))


def price_quantiles(usable_with_category: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category, with exact row counts.

    ``percentile_approx`` returns actual prices whose rank is within ``1/accuracy``
    of the requested rank, from a mergeable sketch built per task: no sort, no
    single-task group.
    """
    price = F.col("unit_price").cast("double")
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], accuracy)
    return usable_with_category.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select(
        "category",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
