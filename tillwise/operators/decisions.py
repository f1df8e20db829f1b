"""Figures behind business decisions: what drives sales, what gaps hide, what to restock or correct.

Sales are first summed per store, channel and product; means per product are then taken over
these sums, of which a product has few, so a best-seller never fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.text import strip_unicode
from tillwise.operators.reports import REVENUE, incomplete_condition, line_revenue, usable_condition

#: Sales of so many days, up to the latest, tell how fast a product sells.
RECENT_DAYS = 28
#: A sale month is reported on this day of the next month.
REPORT_DAY = 5
_DAY_MICROS = 86_400_000_000


def _total(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(REVENUE)


def sale_drivers(usable: DataFrame) -> DataFrame:
    """Per store and per channel: the average sale, and the one its product mix leads to expect.

    Where the expected sale is above the overall one, the segment sells dearer products; where
    the average is above the expected one, it sells more of them at a time.
    """
    cells = usable.groupBy("product_id", "store_id", "channel").agg(
        F.count("*").alias("n"), F.sum("line_revenue").cast("double").alias("revenue")
    )
    of_product = Window.partitionBy("product_id")
    product_mean = F.sum("revenue").over(of_product) / F.sum("n").over(of_product)
    segments = F.array(
        F.struct(F.lit("store").alias("segment_type"), F.col("store_id").alias("segment")),
        F.struct(F.lit("channel").alias("segment_type"), F.col("channel").alias("segment")),
    )
    rows = cells.withColumn("expected", F.col("n") * product_mean).select("n", "revenue", "expected", F.inline(segments))
    found = rows.groupBy("segment_type", "segment").agg(*(F.sum(name).alias(name) for name in ("n", "revenue", "expected")))
    everything = Window.partitionBy("segment_type")  # report rows: one per store or channel
    return found.select(
        "segment_type",
        "segment",
        F.col("n").alias("transaction_count"),
        (F.col("revenue") / F.col("n")).alias("avg_sale"),
        (F.col("expected") / F.col("n")).alias("expected_sale"),
        (F.sum("revenue").over(everything) / F.sum("n").over(everything)).alias("overall_sale"),
    )


def missing_revenue(fact: DataFrame) -> DataFrame:
    """Per store: reported revenue, and an estimate for sales without a quantity or price.

    A missing value is taken as the product's mean over its usable sales. An estimate is a sum
    of products with these means, so it follows from sums per store and product.
    """
    usable, incomplete = usable_condition(), ~F.col("flag_negative_quantity") & incomplete_condition()
    quantity, price = F.col("quantity"), F.col("unit_price")
    number = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)).cast("double"), F.lit(0.0))
    cells = fact.groupBy("product_id", "store_id").agg(
        _total(F.when(usable, line_revenue())).alias("revenue"),
        F.count_if(usable).alias("n"),
        number(usable, quantity).alias("quantities"),
        number(usable, price).alias("prices"),
        F.count_if(incomplete).alias("incomplete"),
        number(incomplete & quantity.isNull(), price).alias("prices_alone"),
        number(incomplete & price.isNull(), quantity).alias("quantities_alone"),
        F.count_if(incomplete & quantity.isNull() & price.isNull()).alias("neither"),
    )
    of_product = Window.partitionBy("product_id")
    sold = F.sum("n").over(of_product)
    mean = lambda name: F.when(sold > 0, F.sum(name).over(of_product) / sold)
    cells = cells.withColumns({"quantity": mean("quantities"), "price": mean("prices")})
    value = (
        F.col("prices_alone") * F.col("quantity")
        + F.col("quantities_alone") * F.col("price")
        + F.col("neither") * F.col("quantity") * F.col("price")
    )
    return cells.groupBy("store_id").agg(
        _total(F.col("revenue")).alias("reported_revenue"),
        F.sum("incomplete").alias("incomplete_rows"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("estimated_revenue"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("incomplete"))), F.lit(0)).cast("long").alias("unestimated_rows"),
    )


def negative_quantity_impact(fact: DataFrame) -> DataFrame:
    """Per store: revenue if negative quantities are returns, and if only their sign is wrong."""
    flagged, priced = F.col("flag_negative_quantity"), ~incomplete_condition()
    sums = fact.groupBy("store_id").agg(
        _total(F.when(usable_condition(), line_revenue())).alias("reported_revenue"),
        F.count_if(flagged & priced).alias("priced_rows"),
        F.count_if(flagged & ~priced).alias("unpriced_rows"),
        _total(F.when(flagged & priced, line_revenue())).alias("negative"),
    )
    reported, negative = F.col("reported_revenue"), F.col("negative")
    results = {"if_returns": (reported + negative).cast(REVENUE), "if_errors": (reported - negative).cast(REVENUE)}
    return sums.withColumns(results).drop("negative")


def units_by_day(fact: DataFrame) -> DataFrame:
    """Units sold per product and day; a day with flagged or incomplete sales alone has 0."""
    sold = F.when(~F.col("flag_negative_quantity"), F.col("quantity"))
    return fact.groupBy("product_id", "txn_date").agg(F.coalesce(F.sum(sold), F.lit(0)).alias("units"))


def restock_plan(products: DataFrame, daily_units: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Per product: days until the stock is down to its reorder level at the recent rate of sale.

    ``conflicts`` names the products whose stock figure is provisional, each once. Unknown
    stock has no answer, nor has stock that nothing was sold of lately.
    """
    latest = daily_units.agg(F.max("txn_date")).first()[0]
    recent = daily_units.where(F.col("txn_date") > F.date_sub(F.lit(latest).cast("date"), RECENT_DAYS))
    recent = recent.groupBy("product_id").agg(F.sum("units").alias("units_sold"))
    left = F.col("stock_on_hand") - F.col("reorder_level")
    days = F.when(left <= 0, F.lit(0.0)).when(F.col("units_sold") > 0, left / (F.col("units_sold") / RECENT_DAYS))
    rows = products.join(recent, "product_id", "left").join(conflicts.withColumn("provisional", F.lit(True)), "product_id", "left")
    return rows.withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("long")).select(
        "product_id",
        "product_name",
        "stock_on_hand",
        "reorder_level",
        "units_sold",
        days.alias("days_to_reorder"),
        F.coalesce("provisional", F.lit(False)).alias("provisional"),
    )


def look_alike(key: str) -> Column:
    """Keys that people mistake for one another: case, outer spaces, and O for 0."""
    return F.translate(F.upper(strip_unicode(key)), "O", "0")


def key_suggestions(used: DataFrame, known: DataFrame) -> DataFrame:
    """For each used key that is not known, the known keys that look alike, with the rows at stake.

    Both hold ``key_type, key_value``; ``used`` one row per sale, ``known`` any number per key.
    """
    known = known.where(F.col("key_value").isNotNull()).distinct()
    counts = used.where(F.col("key_value").isNotNull()).groupBy("key_type", "key_value").agg(F.count("*").alias("sales_rows"))
    orphans = counts.join(known, ["key_type", "key_value"], "left_anti").withColumn("alike", look_alike("key_value"))
    choices = known.select("key_type", look_alike("key_value").alias("alike"), F.col("key_value").alias("suggested_key"))
    return orphans.join(choices, ["key_type", "alike"], "left").select("key_type", "key_value", "suggested_key", "sales_rows")


def unreadable_values(rows: DataFrame, table_name: str, parsed: dict[str, tuple[str, Column]]) -> DataFrame:
    """Texts that are no missing-value marker but could not be read, with their number of rows.

    ``rows`` has markers as NULL; ``parsed`` gives for each clean column its raw column and value.
    """
    entries = (
        F.struct(F.lit(name).alias("column_name"), F.when(value.isNull(), F.col(raw)).alias("raw_value"))
        for name, (raw, value) in parsed.items()
    )
    found = rows.select(F.inline(F.array(*entries))).where(F.col("raw_value").isNotNull())
    counts = found.groupBy("column_name", "raw_value").agg(F.count("*").alias("row_count"))
    return counts.select(F.lit(table_name).alias("table_name"), "column_name", "raw_value", "row_count")


def landings_per_id(rows: DataFrame) -> DataFrame:
    """Per transaction id: its rows, the line that landed first, and when the next one landed."""
    line = F.struct("exported_at", "source_file", "line_number")
    rows = rows.where(F.col("transaction_id").isNotNull()).select("transaction_id", line.alias("line"))
    first = rows.groupBy("transaction_id").agg(F.count("*").alias("id_rows"), F.min("line").alias("first_line"))
    repeated = rows.join(first.where("id_rows > 1"), "transaction_id").where("line > first_line")
    later = repeated.groupBy("transaction_id").agg(F.min("line.exported_at").alias("next_landed"))
    return first.join(later, "transaction_id", "left")


def revenue_restatement(sales: DataFrame, ids: DataFrame) -> DataFrame:
    """Per sale month: revenue as reported early in the next month, and as known now.

    ``sales`` are clean sales that break no rule but perhaps that of unique ids, with
    ``exported_at``; ``ids`` comes from ``landings_per_id`` over all clean sales. A sale counts
    while its id stands on one row only, so of an id's rows only the first can be in a report.
    """
    month = F.trunc("txn_date", "month")
    report = F.unix_date(F.date_add(F.add_months(month, 1), REPORT_DAY - 1)).cast("long") * _DAY_MICROS
    before_report = lambda landed: F.unix_micros(landed) < report
    is_first = F.struct("exported_at", "source_file", "line_number") == F.col("first_line")
    next_came_before = F.coalesce(before_report(F.col("next_landed")), F.lit(False))
    rows = sales.where(usable_condition()).join(ids, "transaction_id").select(
        month.alias("month"),
        line_revenue().alias("revenue"),
        (before_report(F.col("exported_at")) & is_first & ~next_came_before).alias("reported"),
        (F.col("id_rows") == 1).alias("current"),
    )
    return rows.where("reported or current").groupBy("month").agg(
        F.count_if("reported").alias("reported_transactions"),
        _total(F.when(F.col("reported"), F.col("revenue"))).alias("reported_revenue"),
        F.count_if("current").alias("current_transactions"),
        _total(F.when(F.col("current"), F.col("revenue"))).alias("current_revenue"),
        F.count_if(F.col("current") & ~F.col("reported")).alias("added"),
        F.count_if(F.col("reported") & ~F.col("current")).alias("withdrawn"),
    )
