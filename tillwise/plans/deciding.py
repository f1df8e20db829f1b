"""Jobs that prepare a decision: restocking, corrections at the till, and how far reports can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_sale_date
from tillwise.functions.numbers import parse_int_text, parse_money_text
from tillwise.operators import decisions, forecast, model
from tillwise.operators.audit import key_conflicts
from tillwise.operators.cleaning import nullify_tokens
from tillwise.plans import cleaning
from tillwise.plans.frames import RetailFrames
from tillwise.session import stored


def average_sale_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a store or channel has a high average sale for its products or for its quantities."""
    return decisions.sale_drivers(RetailFrames(spark, folder).usable)


def missing_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """How much revenue per store the sales without quantity or price hide."""
    return decisions.missing_revenue(RetailFrames(spark, folder).fact)


def negative_quantity_decision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per store under either reading of negative quantities."""
    return decisions.negative_quantity_impact(RetailFrames(spark, folder).fact)


def restock_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Days that each product's stock lasts until its reorder level."""
    f = RetailFrames(spark, folder)
    daily = stored(decisions.units_by_day(f.fact), "daily-units")
    conflicts = key_conflicts(f.clean_inventory, "product_id", ["stock_on_hand"]).select("product_id")
    return decisions.restock_plan(f.accepted_products, daily, conflicts)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Unit sales of every product in the next four weeks, and how the same forecast did on the last four."""
    f = RetailFrames(spark, folder)
    daily = stored(decisions.units_by_day(f.fact), "daily-units")
    first, latest = daily.agg(F.min("txn_date"), F.max("txn_date")).first()
    known = ((latest - first).days + 1) // forecast.PERIOD_DAYS if latest else 0
    units = stored(forecast.units_by_period(f.accepted_products, daily, latest), "period-units")
    return forecast.demand_forecast(units, known)


def orphan_key_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Known keys that unmatched store and product keys probably misspell."""
    f = RetailFrames(spark, folder)
    keys = lambda rows, *names: rows.select(
        F.inline(F.array(*(F.struct(F.lit(name).alias("key_type"), F.col(name).alias("key_value")) for name in names)))
    )
    known = keys(f.clean_stores, "store_id").unionByName(keys(f.clean_inventory, "product_id"))
    return decisions.key_suggestions(keys(f.clean_sales, "store_id", "product_id"), known)


def unreadable_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw dates and numbers that became missing values because they could not be read."""
    f = RetailFrames(spark, folder)
    readers = {"stock_on_hand": parse_int_text, "reorder_level": parse_int_text, "unit_cost": parse_money_text}
    inventory = nullify_tokens(f.raw_inventory, list(readers))
    sales = {
        "txn_date": ("date", parse_sale_date("date")),
        "quantity": ("quantity", parse_int_text("quantity")),
        "unit_price": ("unit_price", parse_money_text("unit_price")),
    }
    return decisions.unreadable_values(
        inventory, "inventory", {name: (name, read(name)) for name, read in readers.items()}
    ).unionByName(decisions.unreadable_values(cleaning.distinct_sales(f.raw_sales), "sales_transactions", sales))


def monthly_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue changed after its report."""
    f = RetailFrames(spark, folder)
    rows = stored(f.clean_sales_rows, "landed-sales")
    ids = stored(decisions.landings_per_id(rows), "landed-ids")
    repeated = ids.where("id_rows > 1").select("transaction_id", F.lit(True).alias("_dup_id"))
    checked = model.checked_sales(rows, f.accepted_stores, f.accepted_products, repeated)
    valid = checked.where(F.size(F.array_remove("reasons", "duplicate_transaction_id")) == 0)
    return decisions.revenue_restatement(valid, ids)
