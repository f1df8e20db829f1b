"""Audit operators: they describe doubtful data and never change or drop it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import date_format_class
from tillwise.functions.text import is_marker_or_null, strip_unicode
from tillwise.operators.cleaning import row_hash


def duplicate_key_rows(df: DataFrame, key: str, count_name: str = "key_rows") -> DataFrame:
    """Every row whose non-NULL key occurs on two or more rows, each as often as it occurs.

    Counts are aggregated per key and only the repeated keys are joined back, so the
    join's build side is the (usually small) set of repeated keys.
    """
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
    return df.join(repeated, key, "inner").select(*df.columns, count_name)


def null_counts(df: DataFrame, columns: Iterable[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per column with its NULL count, from a single aggregate over the table."""
    columns = list(columns)
    aggs = [F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns]
    extra = extra or {}
    wide = df.agg(*aggs, *[v.alias(k) for k, v in extra.items()])
    return wide.unpivot(list(extra), columns, "column_name", "null_count")


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, key_type: str | None = None) -> DataFrame:
    """Distinct non-NULL keys of ``child`` that ``parent`` lacks (NULL keys ignored)."""
    keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    parents = parent.select(key).where(F.col(key).isNotNull())
    out = keys.join(parents, key, "left_anti")
    return out.select(F.lit(key_type or key).alias("key_type"), F.col(key).alias("key_value"))


def key_conflicts(df: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """Per repeated key, the columns whose values differ among its rows, with the value count.

    A column differs when it has two or more distinct non-NULL values or mixes NULL
    with non-NULL; ``value_count`` counts distinct values with NULL as one value.
    """
    columns = list(columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [
            F.count_distinct(F.col(c)).alias(f"{c}__d"),
            F.max(F.col(c).isNull().cast("int")).alias(f"{c}__n"),
        ]
    # Distinct counts copy every row once per column, so only the rows of repeated keys reach them.
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)
    per_key = df.join(repeated, key, "left_semi").groupBy(key).agg(*aggs)
    stacked = per_key.select(
        key,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), (F.col(f"{c}__d") + F.col(f"{c}__n")).alias("value_count"))
                    for c in columns
                ]
            )
        ).alias("_c"),
    )
    return stacked.select(key, "_c.column_name", F.col("_c.value_count").cast("bigint").alias("value_count")).where(
        F.col("value_count") > 1
    )


def label_variants(df: DataFrame, raw: str, clean: Column, extra: dict[str, Column] | None = None) -> DataFrame:
    """Row counts per (clean label, raw spelling) pair."""
    extra = extra or {}
    return df.groupBy(*[v.alias(k) for k, v in extra.items()], clean.alias("clean_label"), F.col(raw).alias("raw_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def date_format_profile(df: DataFrame, column: str) -> DataFrame:
    """Row counts per date class: missing, each accepted format, or unparsed."""
    cls = date_format_class(F.col(column), is_marker_or_null(F.col(column)))
    return df.groupBy(cls.alias("format_name")).agg(F.count(F.lit(1)).alias("row_count"))


def supplier_variants(df: DataFrame, column: str = "supplier") -> DataFrame:
    """Spellings that differ only in case, surrounding space or a final full stop, grouped by a key."""
    key = F.regexp_replace(strip_unicode(F.lower(F.col(column))), r"\.$", "")
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(key.alias("supplier_key"), F.col(column).alias("variant"))
        .agg(F.count(F.lit(1)).alias("product_rows"))
    )
    multi = (
        counts.groupBy("supplier_key")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1)
        .select("supplier_key")
    )
    return counts.join(multi, "supplier_key", "left_semi")


def value_differs(columns: Iterable[str]) -> list[tuple[str, Column]]:
    """For each column, an aggregate that is true when the group's values are not all equal."""
    out = []
    for c in columns:
        nulls = F.count_if(F.col(c).isNull())
        values_differ = F.coalesce(F.min(F.col(c)) != F.max(F.col(c)), F.lit(False))
        out.append((c, values_differ | ((nulls > 0) & (nulls < F.count(F.lit(1))))))
    return out


def id_reuse(df: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """Per non-NULL key on two or more rows: the row count and the sorted columns that differ."""
    diffs = value_differs(columns)
    per = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"), *[cond.alias(f"_d_{c}") for c, cond in diffs]
    )
    names = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c, _ in diffs])
    return per.where(F.col("row_count") > 1).select(
        key, "row_count", F.array_sort(F.filter(names, lambda x: x.isNotNull())).alias("differing_columns")
    )


def namesakes(dim_store: DataFrame) -> DataFrame:
    """Store name and city pairs held by two or more distinct store ids, with the sorted ids."""
    return (
        dim_store.where(F.col("store_id").isNotNull())
        .groupBy("store_name", "city")
        .agg(F.array_sort(F.collect_set("store_id")).alias("store_ids"))
        .where(F.size("store_ids") > 1)
    )


def repeated_groups(df: DataFrame, columns: list[str], order: list[str], extra: dict[str, Column]) -> DataFrame:
    """Groups of rows equal in ``columns`` (NULL equals NULL) with two or more rows.

    Each group reports its first row by ``order`` and the ``extra`` aggregates.
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    grouped = df.groupBy(row_hash(columns).alias("_h"), *columns).agg(
        first, F.count(F.lit(1)).alias("copies"), *[v.alias(k) for k, v in extra.items()]
    )
    return grouped.where(F.col("copies") > 1).drop("_h")
