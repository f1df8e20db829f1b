"""Column and row operators that turn raw export text into typed, comparable values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import parse_sale_date
from tillwise.functions.numbers import parse_int_text, parse_money_text
from tillwise.functions.text import MISSING_MARKERS, null_if_marker, title_case


def nullify_tokens(df: DataFrame, columns: Iterable[str], tokens: tuple[str, ...] = MISSING_MARKERS) -> DataFrame:
    """Turn empty fields and missing-value markers into NULL in the given columns."""
    return df.withColumns({c: null_if_marker(F.col(c), tokens) for c in columns})


def all_null(columns: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def drop_blank_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows whose every listed column is NULL."""
    return df.where(~all_null(columns))


def first_copies(df: DataFrame, columns: list[str], order: list[str], copies: str = "copies") -> DataFrame:
    """One row per distinct value of ``columns`` (NULL equals NULL), carrying the first copy's ``order`` columns.

    This is an aggregate, not a window: each task collapses its repeats before the
    shuffle and no group is ever buffered, so a row repeated millions of times costs
    no more than one. ``copies`` counts the rows of the group.

    The first copy's lineage is a struct, which makes Spark aggregate by sorting; the
    grouping therefore leads with a 64-bit hash of the row, so the sort runs on an
    exact long prefix (radix sort) and string columns are compared only on a tie.
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    return (
        df.groupBy(row_hash(columns).alias("_h"), *columns)
        .agg(first, F.count(F.lit(1)).alias(copies))
        .select(*columns, *[F.col(f"_first.{c}").alias(c) for c in order], copies)
    )


def row_hash(columns: Iterable[str], *first: Column) -> Column:
    """A 64-bit hash of the values of ``columns`` that tells NULL from any value.

    A constant in ``first`` gives another hash of the same values, independent of the one without.
    """
    parts = [*first]
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def drop_exact_duplicates(df: DataFrame, columns: list[str], order_by: list[str] | None = None) -> DataFrame:
    """Keep one row of each set of rows equal in ``columns`` (NULL equals NULL).

    With ``order_by`` the kept row is the first in that order and its ``order_by``
    values are kept; without it exact repeats are indistinguishable and any one stays.
    """
    if not order_by:
        return df.dropDuplicates(columns)
    return first_copies(df, columns, order_by).drop("copies")


def normalize_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Upper-case join keys. White space is kept: a trailing space stays a different key."""
    return df.withColumns({c: F.upper(F.col(c)) for c in columns})


def normalize_labels(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip and title-case label columns per run of letters."""
    return df.withColumns({c: title_case(F.col(c)) for c in columns})


def map_values(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace whole values; others pass through."""
    c = F.col(column)
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst)))
    return df.withColumn(column, c if expr is None else expr.otherwise(c))


def parse_dates(df: DataFrame, column: str, target: str | None = None) -> DataFrame:
    """Parse sale-date text into a date; text that fits no format gives NULL and the row stays."""
    target = target or column
    out = df.withColumn(target, parse_sale_date(F.col(column)))
    return out.drop(column) if target != column else out


def format_dates(df: DataFrame, column: str, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Render a date column as text in ``pattern`` (ISO by default)."""
    return df.withColumn(column, F.date_format(F.col(column), pattern))


def coerce_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: parse_int_text(F.col(c)) for c in columns})


def coerce_money(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({c: parse_money_text(F.col(c)) for c in columns})


def flag_negative(df: DataFrame, column: str, flag: str, raw: Column | None = None) -> DataFrame:
    """Flag values below zero without changing them; NULL and zero are not flagged.

    ``raw`` lets the flag read the unrounded value, so ``-0.4`` is flagged even
    though it rounds to a quantity of 0.
    """
    value = raw if raw is not None else F.col(column)
    return df.withColumn(flag, F.coalesce(value < 0, F.lit(False)))
