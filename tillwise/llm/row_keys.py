"""Tell rows apart whose own ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import new_run_dir

ROW_KEY = "_row_key"


def with_row_keys(rows: DataFrame) -> DataFrame:
    """The rows with a 64-bit ``ROW_KEY`` that no two share, stored so that every later read sees the same keys."""
    folder = new_run_dir(rows.sparkSession, "keyed-rows")
    rows.withColumn(ROW_KEY, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.parquet(folder)
