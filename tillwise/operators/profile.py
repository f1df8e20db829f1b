"""Cheap column profiles from mergeable sketches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_profile(df: DataFrame, columns: Iterable[str], rsd: float = 0.01) -> DataFrame:
    """Per column: exact non-NULL count and a HyperLogLog++ estimate of distinct values.

    Rows are unpivoted to (column, value) and one sketch is kept per column name:
    each task builds its nine sketches and the final aggregate merges them, so the
    cost is one scan whatever the cardinality. (Nine sketches side by side in one
    ungrouped aggregate would make a buffer row of tens of thousands of fields,
    which is slow to compile.) Values are compared through their text form, which
    is one-to-one for each column's type.
    """
    columns = list(columns)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.inline(pairs))
    return long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("non_null_rows"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"),
    )
