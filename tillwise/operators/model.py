"""Dimensional modelling: dimensions, key acceptance and the checked fact.

Every model constraint (primary key, required columns, text widths, foreign keys)
is evaluated as a column of reasons on each candidate row, before anything is
written. Accepted rows have no reason; the rest are rejects, with all their reasons.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.contracts import DIM_PRODUCT, DIM_STORE, FACT_SALES, PRODUCT_COLUMNS, STORE_COLUMNS
from tillwise.operators.cleaning import row_hash
from tillwise.operators.heavy_keys import mark_known

LABELS = ("payment_method", "channel", "customer_type")


def reasons_column(rules: Iterable[tuple[str, Column]]) -> Column:
    """Sorted codes of the rules whose condition holds (NULL conditions do not count)."""
    codes = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules]
    return F.array_sort(F.filter(F.array(*codes), lambda x: x.isNotNull()))


def too_long(c: str, width: int) -> Column:
    return F.coalesce(F.length(F.col(c)) > width, F.lit(False))


def distinct_dimension(df: DataFrame, columns: Iterable[str] = STORE_COLUMNS) -> DataFrame:
    """Distinct rows; rows that differ on any column all survive, even under one key."""
    return df.select(*columns).distinct()


def resolve_dimension(df: DataFrame, key: str = "product_id", columns: Iterable[str] = PRODUCT_COLUMNS) -> DataFrame:
    """One row per non-NULL key; every other column is its maximum over the key's rows.

    The maximum is taken per column and ignores NULL, so the result can combine values
    that no single source row holds. Partial aggregation keeps a hot key cheap.
    """
    others = [c for c in columns if c != key]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.max(c).alias(c) for c in others])


def repeated_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Key values on two or more rows, with a true ``flag`` column for joining back.

    The NULL group is kept here (an equi-join never matches it) on purpose: with no
    filter to push down, this branch's plan below the grouping is identical to the
    rows' own plan, so Spark reuses that exchange instead of scanning twice.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key, F.lit(True).alias(flag))
    )


def conflicting_keys(df: DataFrame, key: str, columns: list[str], flag: str) -> DataFrame:
    """Non-NULL key values whose rows hold two or more distinct contents over ``columns``.

    Equivalent to "the key is on two or more rows once exact repeats are removed",
    without removing them: per key, the minimum and maximum of two independent
    64- and 32-bit row hashes differ exactly when the contents differ (up to a
    simultaneous collision of both hashes). The buffers are fixed-width, so this is
    a hash aggregate whose shuffle carries one small row per key and task.
    """
    h1 = row_hash(columns)
    h2 = F.hash(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in columns], *[F.col(c).isNull() for c in columns])
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(h1).alias("_h1a"), F.max(h1).alias("_h1b"), F.min(h2).alias("_h2a"), F.max(h2).alias("_h2b")
    )
    return per_key.where((F.col("_h1a") != F.col("_h1b")) | (F.col("_h2a") != F.col("_h2b"))).select(
        key, F.lit(True).alias(flag)
    )


def checked_stores(dim_store: DataFrame) -> DataFrame:
    """Store dimension rows with the reasons, if any, that keep each one out of the model."""
    dup = repeated_keys(dim_store, "store_id", "_dup")
    df = dim_store.join(dup, "store_id", "left")
    rules = [
        ("duplicate_store_key", F.col("_dup")),
        ("long_dimension_value", F.lit(False)),
        ("null_store_key", F.col("store_id").isNull()),
        ("null_store_name", F.col("store_name").isNull()),
    ]
    long_any = F.lit(False)
    for c, w in DIM_STORE.widths.items():
        long_any = long_any | too_long(c, w)
    rules[1] = ("long_dimension_value", long_any)
    return df.select(*STORE_COLUMNS, reasons_column(rules).alias("reasons"))


def checked_products(dim_product: DataFrame) -> DataFrame:
    """Product dimension rows with the reasons, if any, that keep each one out of the model."""
    long_any = F.lit(False)
    for c, w in DIM_PRODUCT.widths.items():
        long_any = long_any | too_long(c, w)
    rules = [("long_dimension_value", long_any), ("null_product_key", F.col("product_id").isNull())]
    return dim_product.select(*PRODUCT_COLUMNS, reasons_column(rules).alias("reasons"))


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0)


def checked_sales(
    clean: DataFrame,
    store_ids: DataFrame,
    product_ids: DataFrame,
    repeated_ids: DataFrame | None = None,
    heavy_products: DataFrame | None = None,
    unknown_products: DataFrame | None = None,
) -> DataFrame:
    """Clean sales rows with the sorted codes of every model rule they break.

    ``store_ids`` and ``product_ids`` hold the accepted dimension keys, each once.
    ``repeated_ids`` (transaction ids on two or more clean rows, flagged ``_dup_id``)
    may be computed upstream, e.g. by ``conflicting_keys`` on the raw rows; by default
    it is counted from ``clean``. The store list is small and is broadcast by the
    adaptive planner from its real size. Rows without an id, and those of
    ``heavy_products`` (see ``operators.heavy_keys``), are spread over all tasks of the
    joins with repeated ids and products. ``unknown_products`` may name the sold products
    that ``product_ids`` lacks, each once: they are far fewer, so rows need not be shuffled
    to meet them.
    """
    dup = repeated_ids if repeated_ids is not None else repeated_keys(clean, "transaction_id", "_dup_id")
    stores = store_ids.select("store_id", F.lit(True).alias("_store_ok"))
    content = [c for c in FACT_SALES.column_names if c in clean.columns]
    df = mark_known(clean, dup, "transaction_id", "_dup_id", spread_by=content).join(stores, "store_id", "left")
    if unknown_products is None:
        df = mark_known(df, product_ids, "product_id", "_product_ok", heavy_products, content)
        unknown_product = F.col("product_id").isNotNull() & F.col("_product_ok").isNull()
    else:
        df = mark_known(df, unknown_products, "product_id", "_unknown", heavy_products, content)
        unknown_product = F.col("_unknown")
    long_label = F.lit(False)
    for c in LABELS:
        long_label = long_label | too_long(c, FACT_SALES.widths[c])
    tid, sid, pid = F.col("transaction_id"), F.col("store_id"), F.col("product_id")
    rules = [
        ("duplicate_transaction_id", F.col("_dup_id")),
        ("long_label", long_label),
        ("long_transaction_id", too_long("transaction_id", FACT_SALES.widths["transaction_id"])),
        ("null_product_id", pid.isNull()),
        ("null_store_id", sid.isNull()),
        ("null_transaction_id", tid.isNull()),
        ("null_txn_date", F.col("txn_date").isNull()),
        ("unknown_product_id", unknown_product),
        ("unknown_store_id", sid.isNotNull() & F.col("_store_ok").isNull()),
    ]
    keep = [c for c in clean.columns]
    return df.select(*keep, reasons_column(rules).alias("reasons"))


def fact_rows(checked: DataFrame) -> DataFrame:
    """Accepted sales in the fact's column order."""
    return accepted(checked).select(*FACT_SALES.column_names)


def violation_summary(sales_checked: DataFrame, store_checked: DataFrame, product_checked: DataFrame) -> DataFrame:
    """Rows failing each rule (a row counts under each rule it fails); rules with none are absent."""
    parts = [df.select(F.explode("reasons").alias("rule")) for df in (sales_checked, store_checked, product_checked)]
    rules = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rules.groupBy("rule").agg(F.count(F.lit(1)).alias("violating_rows"))


def excluded_count(clean: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Clean rows whose non-NULL store or product key matches no dimension row; each row once.

    Written as two left joins against distinct keys instead of ``NOT IN``, which Spark
    would plan as nested-loop joins. A NULL key alone does not count.
    """
    s = dim_store.select("store_id").where(F.col("store_id").isNotNull()).distinct().withColumn("_s", F.lit(True))
    p = dim_product.select("product_id").distinct().withColumn("_p", F.lit(True))
    df = clean.select("store_id", "product_id").join(s, "store_id", "left").join(p, "product_id", "left")
    unknown = (F.col("store_id").isNotNull() & F.col("_s").isNull()) | (
        F.col("product_id").isNotNull() & F.col("_p").isNull()
    )
    return df.agg(F.count_if(unknown).alias("excluded_rows"))
