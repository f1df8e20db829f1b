"""Invariants: date parsing agrees with Python's parser; results do not depend on input splits."""

import datetime as dt
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise.functions import parse_sale_date
from tillwise.plans import auditing, cleaning
from tillwise.sources.raw import read_raw

_SHAPES = [
    (re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), "%Y-%m-%d"),
    (re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"), "%m/%d/%Y"),
    (re.compile(r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}"), "%d-%b-%Y"),
]
_MONTHS = ["jan", "Feb", "MAR", "apr", "May", "jun", "Jul", "aug", "SEP", "oct", "Nov", "dec", "Foo"]


def python_parse(text):
    for shape, fmt in _SHAPES:
        if shape.fullmatch(text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


date_texts = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m}-{d:02d}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{m}/{d}/{y}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{d}-{m}-{y}", st.integers(1990, 2030), st.sampled_from(_MONTHS), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{d:02d}/{m:02d}/{y % 100:02d}", st.integers(1990, 2030), st.integers(1, 12), st.integers(1, 28)),
)


@given(st.lists(date_texts, min_size=1, max_size=40))
@settings(max_examples=15, deadline=None)
def test_parse_sale_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sale_date(F.col("t"))).collect()]
    assert got == [python_parse(t) for t in texts]


def test_cleaning_does_not_depend_on_input_splits(spark, small_dir):
    raw = read_raw(spark, small_dir, "sales_transactions")
    baseline = Counter(tuple(r) for r in cleaning.clean_sales(raw).collect())
    for parts in (1, 7):
        shuffled = raw.repartition(parts, F.rand(seed=parts))
        assert Counter(tuple(r) for r in cleaning.clean_sales(shuffled).collect()) == baseline


def test_ledger_adds_up(spark, odd_dir):
    (row,) = auditing.sales_cleaning_ledger(spark, odd_dir).collect()
    assert row["raw_rows"] == row["blank_rows"] + row["duplicate_rows"] + row["clean_rows"]
    assert row["clean_rows"] == auditing.clean_sales_export(spark, odd_dir).count()
