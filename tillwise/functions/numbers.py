"""Number parsing for quantities, stock figures, prices and costs held as text.

A value is a number only when its whole text (white space at the ends aside) is a
plain decimal: an optional sign, digits and an optional fraction. Units, thousands
separators, words and ``NaN`` or ``inf`` are not numbers. Parsing goes through a wide
decimal, never a double, so no precision is lost and ``4.0`` is accepted for an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from tillwise.functions.text import strip_unicode

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WIDE_DECIMAL = DecimalType(38, 18)
MONEY = DecimalType(10, 2)


def parse_decimal_text(c: Column | str) -> Column:
    """The exact value of a plain decimal text as decimal(38,18); NULL for anything else."""
    t = strip_unicode(c)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(WIDE_DECIMAL))


def sign_of_text(c: Column | str) -> Column:
    """-1, 0 or 1 for a plain decimal of any length; NULL for anything else."""
    t = strip_unicode(c)
    sign = F.when(~t.rlike("[1-9]"), F.lit(0)).when(t.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    return F.when(t.rlike(_PLAIN_DECIMAL), sign)


def parse_int_text(c: Column | str) -> Column:
    """A plain decimal rounded half away from zero to an int; NULL if not a number or too large."""
    return F.round(parse_decimal_text(c), 0).try_cast(IntegerType())


def parse_money_text(c: Column | str) -> Column:
    """A plain decimal as decimal(10,2), rounded half away from zero; NULL if not a number or too large."""
    return parse_decimal_text(c).try_cast(MONEY)
