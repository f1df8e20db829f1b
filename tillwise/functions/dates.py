"""Sale-date parsing for the three formats the till exports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (class name, whole-text shape, Spark date pattern), tried in this order.
# Slash dates are month first. The shapes insist on a four-digit year and no
# surrounding text; the pattern then rejects impossible calendar days.
DATE_FORMATS: tuple[tuple[str, str, str], ...] = (
    ("iso", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    ("month_first", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    ("day_month_name", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),
)


def _try_date(c: Column, pattern: str) -> Column:
    return F.try_to_date(c, pattern)


def parse_sale_date(c: Column | str) -> Column:
    """Date of the first format whose shape and calendar both fit; NULL when none does."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for _, shape, pattern in DATE_FORMATS:
        parsed = F.when(c.rlike(shape), _try_date(c, pattern))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def date_format_class(c: Column | str, missing: Column) -> Column:
    """Name of the first format that parses the text: 'missing', a format name or 'unparsed'."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(missing, F.lit("missing"))
    for name, shape, pattern in DATE_FORMATS:
        expr = expr.when(c.rlike(shape) & _try_date(c, pattern).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("unparsed"))
