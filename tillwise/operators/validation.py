"""Validation operators: counts, orphans, repeated keys, ranges, lookups and reconciliations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.contracts import TableContract
from tillwise.operators.repeats import rows_with_keys


def check_primary_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """(table_name, key_value, row_count) for each NULL or repeated key; NULL keys form one group."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "row_count"
    )


def check_columns(df: DataFrame, contract: TableContract) -> DataFrame:
    """(table_name, column_name, violation, row_count) for NULL required columns and over-long text.

    One aggregate over the table counts every check; combinations with no failing row are dropped.
    """
    checks: list[tuple[str, str, Column]] = []
    for c in contract.required:
        checks.append((c, "null", F.col(c).isNull()))
    for c, w in contract.widths.items():
        checks.append((c, "too_long", F.coalesce(F.length(F.col(c)) > w, F.lit(False))))
    wide = df.agg(*[F.count_if(cond).cast("bigint").alias(f"{c}|{v}") for c, v, cond in checks])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("violation"), F.col(f"`{c}|{v}`").alias("row_count"))
            for c, v, _ in checks
        ]
    )
    return wide.select(F.inline(rows)).where(F.col("row_count") > 0).select(
        F.lit(contract.name).alias("table_name"), "column_name", "violation", "row_count"
    )


def check_foreign_keys(df: DataFrame, references: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Rows whose non-NULL foreign key matches no key of its dimension, one row per row and key.

    ``references`` maps each key column to its dimension. NULL keys are not listed (they
    break NOT NULL instead). The rows are read once, however many keys there are.
    """
    checked, failures = df, []
    for fk, dim in references.items():
        known = f"_known_{fk}"
        keys = dim.select(F.col(fk).alias(known)).where(F.col(known).isNotNull()).distinct()
        checked = checked.join(keys, F.col(fk) == F.col(known), "left")
        failure = F.struct(F.lit(fk).alias("fk_column"), F.col(fk).alias("key_value"))
        failures.append(F.when(F.col(fk).isNotNull() & F.col(known).isNull(), failure))
    return checked.select(*columns, F.inline(F.array_compact(F.array(*failures))))


def table_counts(tables: dict[str, DataFrame], name_col: str = "tbl") -> DataFrame:
    """(name, row_count) per table: one count aggregate per table, unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(fact: DataFrame, dim: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """Rows of ``fact`` whose key is NULL or matches no dimension key.

    The few keys without a dimension row are found first, so only rows that may have one are shuffled.
    """
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    known = keys.withColumn("_known", F.lit(True))
    unknown = fact.select(key).distinct().join(known, key, "left").where(F.col("_known").isNull()).select(key)
    _, found = rows_with_keys(fact, unknown, key)
    return found.join(keys, key, "left_anti").select(*columns)


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "row_count") -> DataFrame:
    """Key values on two or more rows, with counts. NULL keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def value_range(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def lookup_rows(df: DataFrame, key: str, values: DataFrame) -> DataFrame:
    """Rows whose key equals one of ``values`` (a one-column DataFrame of the same name).

    The values arrive as a DataFrame and are joined, not collected into an ``IN`` list,
    so the list can be as long as the data.
    """
    wanted = values.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(wanted, key, "left_semi")


def reconcile_counts(source: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Per key (NULL-safe), the row counts on both sides where they differ; absent counts are 0."""
    s = source.groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    t = loaded.groupBy(key).agg(F.count(F.lit(1)).alias("loaded_rows")).withColumnRenamed(key, "_k")
    joined = s.join(t, s[key].eqNullSafe(t["_k"]), "full_outer")
    return joined.select(
        F.coalesce(F.col(key), F.col("_k")).alias(key),
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
    ).where(F.col("source_rows") != F.col("loaded_rows"))


def row_fingerprint(columns: list[str]) -> Column:
    """A 64-bit hash of a row's values; NULL markers are hashed too, so (NULL, 'a') != ('a', NULL)."""
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def multiset_fingerprint(df: DataFrame) -> DataFrame:
    """One row: row count and an order-independent hash of all rows (sums of two row hashes).

    Two tables with equal fingerprints hold the same rows as a multiset, up to hash
    collisions; the check is a single aggregate, with no shuffle of the rows.
    """
    return df.agg(*fingerprint_aggregates(df.columns))


def fingerprint_aggregates(cols: list[str]) -> list[Column]:
    h1 = row_fingerprint(cols).cast("decimal(38,0)")
    h2 = F.hash(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]).cast("decimal(38,0)")
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.concat_ws(
            ":",
            F.coalesce(F.sum(h1), F.lit(0)).cast("string"),
            F.coalesce(F.sum(h2), F.lit(0)).cast("string"),
        ).alias("rows_hash"),
    ]
