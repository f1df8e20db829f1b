"""Clean CSV exports: write them so that they read back to the same rows.

Spark's CSV writer trims white space by default, which would change values such
as a store id with a trailing space; both trims are turned off here. NULL is an
empty field, dates are ISO, decimals keep two places and flags are 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Stands for a quoted empty text while reading, which would otherwise be NULL like an empty field.
EMPTY_TEXT = "\u0001"
#: Column with the text of a record that does not fit the header.
MALFORMED = "_malformed"
#: A file that may hold line breaks in values is read by one task.
ROWS_PER_FILE = 1_000_000


def to_export_text(df: DataFrame) -> DataFrame:
    """Render every column as the text the export holds: flags as 0/1, dates as ISO."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = c.cast("int").cast("string")
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing any earlier export at ``path``."""
    to_export_text(df).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv_records(spark: SparkSession, path: str, keep_malformed: bool, *more: Column) -> DataFrame:
    """Read headered CSV files as text columns named by their header, which all files must share.

    Empty fields are NULL, quoted empty fields empty texts; white space and line breaks stay.
    A record with more or fewer fields than the header stops the job, or with
    ``keep_malformed`` has its text in the column ``MALFORMED``. ``more`` columns, such as
    file metadata, are added.
    """
    options = {**CSV_OPTIONS, "emptyValue": EMPTY_TEXT, "multiLine": "true"}
    names = spark.read.options(**options).csv(path).columns
    schema = StructType([StructField(name, StringType()) for name in (*names, MALFORMED)])
    # Every field is parsed, even if unused: otherwise a short or long record would pass.
    options |= {"enforceSchema": "false", "columnPruning": "false", "columnNameOfCorruptRecord": MALFORMED}
    text = spark.read.schema(schema).options(**options, mode="PERMISSIVE" if keep_malformed else "FAILFAST").csv(path)
    values = (F.when(F.col(f"`{c}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{c}`")).alias(c) for c in names)
    # Spark refuses to read this column alone, so it is taken from an array with another one.
    malformed = F.element_at(F.array(MALFORMED, F.col(f"`{names[0]}`")), 1).alias(MALFORMED)
    return text.select(*values, malformed, *more)


def read_csv_export_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read an export folder back, every field as text; ``columns`` names them by position."""
    text = read_csv_records(spark, path, False).drop(MALFORMED)
    return text.toDF(*columns) if columns else text


def retype(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast text columns back to a typed schema by position; flags read 0/1, empty reads false."""
    cols = []
    for src, f in zip(df.columns, schema.fields):
        c = F.col(src)
        if isinstance(f.dataType, BooleanType):
            c = F.coalesce(c.try_cast("int") == 1, F.lit(False))
        elif isinstance(f.dataType, DateType):
            c = F.try_to_date(c, "yyyy-MM-dd")
        else:
            c = c.try_cast(f.dataType) if not isinstance(f.dataType, StringType) else c
        cols.append(c.alias(f.name))
    return df.select(*cols)
