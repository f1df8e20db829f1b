"""Declared-schema intake of the raw exports.

The raw tables hold every business column as text exactly as the export spelled
it. They are read with their declared schema, never an inferred one, so a typo in
a number cannot change a column's type and nothing is parsed before cleaning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.contracts import RAW_BUSINESS_COLUMNS, RAW_SCHEMAS
from tillwise.functions.text import is_marker_or_null
from tillwise.session import join_path
from tillwise.sources.exports import MALFORMED, read_csv_records


class MissingColumnsError(ValueError):
    """A raw export lacks columns that its declared schema requires."""


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def raw_table_path(spark: SparkSession, folder: str, table: str) -> str:
    """``<table>.csv`` (a file or a folder of files) where there is one, else ``<table>.parquet``."""
    csv = join_path(folder, f"{table}.csv")
    return csv if _exists(spark, csv) else join_path(folder, f"{table}.parquet")


def read_raw(spark: SparkSession, folder: str, table: str, skip_malformed: bool = False) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema.

    A declared column that the stored table lacks stops the intake, instead of silently
    reading as NULL. So does a malformed CSV line, unless ``skip_malformed`` leaves it to
    ``malformed_lines``.
    """
    path, schema = raw_table_path(spark, folder, table), RAW_SCHEMAS[table]
    is_csv = path.endswith(".csv")
    stored = read_export_csv(spark, path, table, skip_malformed) if is_csv else spark.read.parquet(path)
    missing = sorted(set(schema.names) - set(stored.columns))
    if missing:
        raise MissingColumnsError(f"{table}: missing declared columns {missing}")
    return stored.select(*schema.names) if is_csv else spark.read.schema(schema).parquet(path)


def read_export_csv(spark: SparkSession, path: str, table: str, skip_malformed: bool = False) -> DataFrame:
    """Headered CSV exports as text, with the lineage columns that the table declares.

    All files must have the same header. ``line_number`` counts records from 2, as line 1 is
    the header; ``exported_at`` is when the file was written.
    """
    well_formed = F.col(MALFORMED).isNull()
    if "source_file" not in RAW_SCHEMAS[table].names:
        return read_csv_records(spark, path, skip_malformed).where(well_formed).drop(MALFORMED)
    # A file is read by one task, in order, so ids within a file are consecutive.
    lineage = F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("exported_at")
    rows = read_csv_records(spark, path, skip_malformed, *lineage, F.monotonically_increasing_id().alias("_id"))
    # One row for each file.
    first = rows.groupBy("source_file").agg(F.min("_id").alias("_first"))
    number = (F.col("_id") - F.col("_first") + 2).cast("int")
    return rows.where(well_formed).join(F.broadcast(first), "source_file").withColumn("line_number", number).drop("_id", "_first", MALFORMED)


def malformed_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The file and text of each record of a CSV export that does not fit its header."""
    file = F.col("_metadata.file_path").alias("source_file")
    records = read_csv_records(spark, raw_table_path(spark, folder, table), True, file)
    return records.where(F.col(MALFORMED).isNotNull()).select("source_file", F.col(MALFORMED).alias("line"))


def intake_report(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> DataFrame:
    """Rows read and blank rows per raw table, one aggregate each.

    A table that lacks a declared column stops the job, so ``missing_columns`` is empty.
    """
    parts = []
    for table in tables:
        columns = RAW_BUSINESS_COLUMNS[table]
        blank = reduce(Column.__and__, (is_marker_or_null(F.col(c)) for c in columns))
        counts = read_raw(spark, folder, table).agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(blank).alias("blank_rows"))
        parts.append(counts.select(F.lit(table).alias("table_name"), "*", F.array().cast("array<string>").alias("missing_columns")))
    return reduce(DataFrame.unionByName, parts)
