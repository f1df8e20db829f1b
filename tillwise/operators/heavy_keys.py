"""Joins that stay balanced when one key is on a large share of all rows.

A shuffle join sends all rows of a key to one task. A frequency sketch, built by every task
and merged, names the few keys that are on many rows; these meet their dimension rows by
broadcast. In the shuffle they, and rows without a key, are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy from this share of the rows on, so there are fewer than 1 / HEAVY_SHARE such keys.
HEAVY_SHARE = 0.005
# Entries of the sketch; a count is off by at most some multiple of rows / SKETCH_ITEMS.
SKETCH_ITEMS = 16_384


def heavy_keys(rows: DataFrame, column: str, share: float = HEAVY_SHARE) -> DataFrame:
    """The non-NULL values of a text ``column`` that are on about ``share`` of all rows or more, each once."""
    most = int(1 / share)
    found = rows.agg(
        F.expr(f"approx_top_k({column}, {most}, {SKETCH_ITEMS})").alias("top"), F.count(F.lit(1)).alias("rows")
    )
    top = found.select("rows", F.explode("top").alias("entry"))
    heavy = top.where((F.col("entry.count") >= F.col("rows") * share) & F.col("entry.item").isNotNull())
    return heavy.select(F.col("entry.item").alias(column))


def mark_known(
    rows: DataFrame, keys: DataFrame, column: str, flag: str, heavy: DataFrame | None = None, spread_by: list[str] | None = None
) -> DataFrame:
    """Add ``flag``: true where ``keys`` (each value once) holds the row's ``column``, else NULL.

    The same as a left join with ``keys``. ``heavy`` are values of ``column`` to keep out of its
    shuffle, at most some hundreds, as ``heavy_keys`` gives them. Such rows are dealt by a hash of the
    columns ``spread_by``, by default all; others need not be read for it.
    """
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*(spread_by or rows.columns)).cast("string"))  # matches no key
    known = keys.select(F.col(column).alias("_key"), F.lit(True).alias(flag))
    if heavy is None:
        keyed = rows.withColumn("_key", F.coalesce(F.col(column), spread))
        return keyed.join(known, "_key", "left").drop("_key")
    marked = heavy.join(known.withColumnRenamed("_key", column), column, "left").select(column, F.lit(True).alias("_heavy"), F.col(flag).alias("_known"))
    keyed = rows.join(F.broadcast(marked), column, "left")
    keyed = keyed.withColumn("_key", F.when(F.col("_heavy") | F.col(column).isNull(), spread).otherwise(F.col(column)))
    joined = keyed.join(known, "_key", "left").withColumn(flag, F.coalesce(flag, "_known"))
    return joined.drop("_key", "_heavy", "_known")
