"""Differences between two versions of a table, found through fingerprints of buckets.

Keys are dealt into buckets. Equal buckets are told by one small aggregate of each version;
only rows of the others are joined and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.validation import fingerprint_aggregates

BUCKETS = 4096


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key_value, change, changed_columns`` for every key whose row differs; keys are unique and not NULL.

    ``change`` is added, removed or changed. ``changed_columns`` names, sorted, the columns
    whose values differ (NULL equals NULL). Both versions have the same columns.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("_bucket")
    sides = [side.select(*new.columns, bucket) for side in (old, new)]
    marks = [side.groupBy("_bucket").agg(*fingerprint_aggregates(new.columns)) for side in sides]
    same = marks[0].join(marks[1], ["_bucket", "row_count", "rows_hash"], "left_semi").select("_bucket")
    # At most one row for each bucket.
    before, after = (side.join(F.broadcast(same), "_bucket", "left_anti") for side in sides)

    others = sorted(name for name in new.columns if name != key)
    rows = [side.select(F.col(key).alias("key_value"), F.struct(*others).alias(name)) for side, name in ((before, "_old"), (after, "_new"))]
    both = rows[0].join(rows[1], "key_value", "full_outer")
    differ = F.array_compact(F.array(*(F.when(~F.col(f"_old.{name}").eqNullSafe(F.col(f"_new.{name}")), F.lit(name)) for name in others)))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    found = both.select("key_value", change.alias("change"), differ.alias("_columns"))
    found = found.where((F.col("change") != "changed") | (F.size("_columns") > 0))
    return found.select("key_value", "change", F.when(F.col("change") == "changed", F.col("_columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def version_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """The changes of several tables, named by ``table_name``; ``keys`` holds each table's primary key."""
    out = None
    for name, key in keys.items():
        changes = table_changes(old[name], new[name], key).select(F.lit(name).alias("table_name"), "*")
        out = changes if out is None else out.unionByName(changes)
    return out
