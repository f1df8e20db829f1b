import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise.functions import (
    parse_int_text,
    parse_money_text,
    parse_sale_date,
    title_case,
)
from tillwise.functions.text import null_if_marker


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).collect()[0]["o"]


@pytest.mark.parametrize(
    "raw, want",
    [
        ("walk-in", "Walk-In"),
        ("\t personal  care　", "Personal  Care"),
        ("HOUSEHOLD", "Household"),
        ("gcash", "Gcash"),
        ("in-store", "In-Store"),
        ("baby care ", "Baby Care"),
        ("o'neil 2x", "O'Neil 2X"),
        ("", ""),
        (None, None),
    ],
)
def test_title_case(spark, raw, want):
    assert one(spark, title_case, raw) == want


@given(st.text(alphabet=st.sampled_from(list("abcXYZ -'\t1é")), max_size=12))
@settings(max_examples=60, deadline=None)
def test_title_case_matches_python_on_cased_letters(spark, raw):
    assert one(spark, title_case, raw) == raw.strip().title()


@pytest.mark.parametrize(
    "raw, want",
    [
        ("2025-06-01", dt.date(2025, 6, 1)),
        ("2025-6-1", dt.date(2025, 6, 1)),
        ("06/01/2025", dt.date(2025, 6, 1)),
        ("6/1/2025", dt.date(2025, 6, 1)),
        ("01-Jun-2025", dt.date(2025, 6, 1)),
        ("1-JUN-2025", dt.date(2025, 6, 1)),
        ("13/01/2025", None),
        ("2025-02-30", None),
        ("01-Jun-25", None),
        (" 2025-06-01", None),
        ("2025-06-01 10:00", None),
        ("unknown", None),
        (None, None),
    ],
)
def test_parse_sale_date(spark, raw, want):
    assert one(spark, parse_sale_date, raw) == want


@pytest.mark.parametrize(
    "raw, want",
    [("4", 4), ("4.0", 4), (" 5 ", 5), ("2.5", 3), ("-2.5", -3), ("-0.4", 0), ("abc", None), ("1O", None),
     ("3 pcs", None), ("two", None), ("?", None), ("NaN", None), ("1e3", None), ("99999999999", None)],
)
def test_parse_int_text(spark, raw, want):
    assert one(spark, parse_int_text, raw) == want


@pytest.mark.parametrize(
    "raw, want",
    [("1.5", Decimal("1.50")), ("1.005", Decimal("1.01")), ("-2.345", Decimal("-2.35")), ("1,299.00", None),
     ("123456789.00", None), ("N/A", None)],
)
def test_parse_money_text(spark, raw, want):
    assert one(spark, parse_money_text, raw) == want


@pytest.mark.parametrize("raw, want", [("N/A", None), ("n/a", None), ("", None), ("NA", None), (" N/A", " N/A"), ("x", "x")])
def test_markers_match_exactly_before_trimming(spark, raw, want):
    assert one(spark, null_if_marker, raw) == want

