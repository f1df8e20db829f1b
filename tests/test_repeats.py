"""Repeats are found without a shuffle of all rows; the sales here are made up."""

from datetime import datetime

from pyspark.sql import functions as F

from tillwise.contracts import RAW_SCHEMAS
from tillwise.operators import repeats
from tillwise.operators.cleaning import row_hash
from tillwise.operators.validation import orphan_rows
from tillwise.plans import cleaning


def sales(spark):
    """T0 to T199, the first without an id; the first ten also in an earlier file; and a blank line."""
    sale = lambda n, file, day: (f"T{n}" if n else None, "2025-06-01", "S1", "P1", "1", "2.50", "Cash", None, "Member", file, n + 2, datetime(2025, 6, day))
    blank = (*[None] * 9, "b.csv", 500, datetime(2025, 6, 3))
    rows = [sale(n, "b.csv", 3) for n in range(200)] + [sale(n, "a.csv", 2) for n in range(10)] + [blank]
    return spark.createDataFrame(rows, RAW_SCHEMAS["sales_transactions"])


def test_only_rows_that_may_repeat_are_compared(spark, monkeypatch):
    compared = []
    first_copies = cleaning.first_copies
    monkeypatch.setattr(cleaning, "first_copies", lambda rows, *args: compared.append(rows.count()) or first_copies(rows, *args))
    found = {row["line_number"]: (row["source_file"], row["copies"]) for row in cleaning.distinct_sales(sales(spark)).collect()}
    assert found == {n + 2: ("a.csv", 2) if n < 10 else ("b.csv", 1) for n in range(200)}
    assert compared == [20]


def test_contents_that_share_a_bit_stay_apart(spark, monkeypatch):
    expected = sorted(cleaning.distinct_sales(sales(spark)).collect(), key=str)
    monkeypatch.setattr(repeats, "SET_BITS", 64)
    assert sorted(cleaning.distinct_sales(sales(spark)).collect(), key=str) == expected


def test_every_bit_of_a_word_can_be_set(spark):
    rows = spark.range(2000).withColumn("id", F.col("id").cast("string"))
    marked = repeats.marks(rows.select(row_hash(["id"]).alias("hash")))
    others, found = repeats.split_by_marks(rows, ["id"], marked)
    assert others.count() == 0 and found.count() == 2000


def test_a_join_with_few_keys_keeps_every_row(spark):
    rows = spark.createDataFrame([(f"K{n % 50}" if n % 7 else None, n) for n in range(300)], "k string, n int")
    few = spark.createDataFrame([("K1", "x"), ("K3", None), (None, "y"), ("K99", "z")], "k string, v string")
    joined = repeats.left_join_few(rows, few, "k").select("k", "n", "v")
    assert sorted(joined.collect(), key=str) == sorted(rows.join(few, "k", "left").select("k", "n", "v").collect(), key=str)


def test_orphans_have_no_key_or_an_unknown_one(spark):
    rows = spark.createDataFrame([("P1", 1), ("P2", 2), (None, 3), ("P2", 4), ("P3", 5)], "product_id string, n int")
    known = spark.createDataFrame([("P1",), ("P3",), (None,), ("P1",)], "product_id string")
    assert sorted(row["n"] for row in orphan_rows(rows, known, "product_id", ["n"]).collect()) == [2, 3, 4]
