"""Operators on small hand-made frames (all values made up), and raw CSV intake."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.fixtures import write_fixture
from tillwise.contracts import FACT_SALES, RAW_BUSINESS_COLUMNS
from tillwise.operators import cleaning, validation
from tillwise.plans import cleaning as clean_plans
from tillwise.sources.exports import CSV_OPTIONS
from tillwise.sources.raw import read_export_csv, read_raw


def test_drop_exact_duplicates_keeps_first_in_order(spark):
    df = spark.createDataFrame(
        [("a", None, 3), ("a", None, 1), ("b", "x", 2), (None, None, 5), (None, None, 4)], "k string, v string, o int"
    )
    got = Counter(tuple(r) for r in cleaning.drop_exact_duplicates(df, ["k", "v"], ["o"]).collect())
    assert got == Counter([(None, None, 4), ("a", None, 1), ("b", "x", 2)])


def test_format_dates(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),), (None,)], "d date")
    assert [r[0] for r in cleaning.format_dates(df, "d").collect()] == ["2024-03-05", None]


def test_check_columns_and_keys(spark):
    rows = [("T1", dt.date(2024, 1, 1), "S-1", "P-1"), ("T1", None, "S-1", "P-1"), (None, dt.date(2024, 1, 2), "S-12345678901", "P-1")]
    df = spark.createDataFrame(rows, "transaction_id string, txn_date date, store_id string, product_id string")
    for c in ("quantity", "unit_price", "payment_method", "channel", "customer_type"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    cols = {(r[1], r[2]): r[3] for r in validation.check_columns(df, FACT_SALES).collect()}
    assert cols == {("transaction_id", "null"): 1, ("txn_date", "null"): 1, ("store_id", "too_long"): 1}
    keys = {r[1]: r[2] for r in validation.check_primary_key(df, "transaction_id", "fact_sales").collect()}
    assert keys == {"T1": 2, None: 1}
    dim = spark.createDataFrame([("S-1",)], "store_id string")
    fk = [(r["transaction_id"], r["key_value"]) for r in validation.check_foreign_keys(df, {"store_id": dim}, ["transaction_id"]).collect()]
    assert fk == [(None, "S-12345678901")]


def test_raw_csv_intake_cleans_like_the_table(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "tables"))
    raw = read_raw(spark, folder, "sales_transactions")
    csv_path = str(tmp_path / "sales_csv")
    # a raw export as a till writes it: text fields, empty for missing
    raw.select(*RAW_BUSINESS_COLUMNS["sales_transactions"]).write.options(**CSV_OPTIONS).csv(csv_path)
    from_csv = read_export_csv(spark, csv_path, "sales_transactions")
    from_csv = from_csv.withColumns(
        {"source_file": F.lit("exports/a.csv"), "line_number": F.lit(2), "exported_at": F.lit(dt.datetime(2024, 3, 20))}
    )
    cols = ["transaction_id", "txn_date", "store_id", "product_id", "quantity", "unit_price", "payment_method", "channel", "customer_type"]
    a = Counter(tuple(r) for r in clean_plans.clean_sales_rows(from_csv).select(*cols).collect())
    b = Counter(tuple(r) for r in clean_plans.clean_sales_rows(raw).select(*cols).collect())
    assert a == b
