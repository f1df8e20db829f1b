"""Repeated full runs, CSV exports as input, exact exports, repairs and averages. All values are made up."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import write_fixture
from tillwise.contracts import RAW_BUSINESS_COLUMNS, RAW_SCHEMAS
from tillwise.operators import reports
from tillwise.plans import publishing, serving
from tillwise.plans.frames import RetailFrames
from tillwise.sources.catalog import point_table
from tillwise.sources.exports import CSV_OPTIONS, read_csv_export_text, write_csv_export
from tillwise.sources.raw import MissingColumnsError, read_raw


def _rewrite(spark, folder, change):
    """Replace the fixture's sales by a changed copy."""
    path = f"{folder}/sales_transactions.parquet"
    rows = change(spark.read.parquet(path))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    rows.write.mode("overwrite").parquet(path)


def _published(spark, result, name):
    return spark.read.parquet(result.outputs[name])


def test_each_run_publishes_the_current_exports(spark, tmp_path):
    folder, output = write_fixture(spark, str(tmp_path / "in")), str(tmp_path / "out")
    first = publishing.full_refresh(spark, folder, output)
    before = _published(spark, first, "fact_sales").count()
    assert publishing.full_refresh(spark, folder, output).counts == first.counts

    new = {"transaction_id": "T900", "date": "2024-03-09", "store_id": "S-1", "product_id": "P-1", "quantity": "1", "unit_price": "7.00"}

    def corrected(sales):
        row = sales.where("transaction_id = 'T2'").limit(1).withColumns({name: F.lit(value) for name, value in new.items()})
        return sales.withColumn("unit_price", F.when(F.col("transaction_id") == "T2", "999.00").otherwise(F.col("unit_price"))).union(row)

    _rewrite(spark, folder, corrected)
    fact = _published(spark, publishing.full_refresh(spark, folder, output), "fact_sales")
    prices = {row["transaction_id"]: row["unit_price"] for row in fact.collect()}
    assert fact.count() == before + 1
    assert (prices["T2"], prices["T900"]) == (Decimal("999.00"), Decimal("7.00"))
    with pytest.raises(publishing.ModelBuildError):
        publishing.full_refresh(spark, folder, output, on_violation="fail")


def test_a_run_from_csv_exports_gives_the_same_model(spark, tmp_path):
    folder, csv = write_fixture(spark, str(tmp_path / "in")), str(tmp_path / "csv")
    for table, columns in RAW_BUSINESS_COLUMNS.items():
        read_raw(spark, folder, table).select(*columns).coalesce(1).write.options(**CSV_OPTIONS).csv(f"{csv}/{table}.csv")
    tables = [publishing.full_refresh(spark, of, str(tmp_path / name)) for name, of in (("a", folder), ("b", csv))]
    for name in ("dim_store", "dim_product", "fact_sales"):
        a, b = (sorted(map(str, _published(spark, result, name).collect())) for result in tables)
        assert a == b
    lines = read_raw(spark, csv, "sales_transactions").agg(F.min("line_number"), F.max("line_number"), F.count("*")).first()
    assert (lines[0], lines[1]) == (2, lines[2] + 1)
    spark.read.parquet(f"{folder}/inventory.parquet").drop("category").write.options(**CSV_OPTIONS).csv(f"{tmp_path}/short/inventory.csv")
    with pytest.raises(MissingColumnsError, match="category"):
        read_raw(spark, f"{tmp_path}/short", "inventory")


def test_exports_read_back_exactly(spark, tmp_path):
    values = ["", None, " ", " outer ", "two\nlines", 'a "quoted" word', "comma, too", '"', "\t", "é"]
    rows = spark.createDataFrame([(str(n), value) for n, value in enumerate(values)], "id string, value string")
    write_csv_export(rows, str(tmp_path / "csv"))
    assert dict(read_csv_export_text(spark, str(tmp_path / "csv")).collect()) == dict(rows.collect())
    assert publishing.write_exports(spark, {"rows": rows}, str(tmp_path / "checked")).first()["rows_written"] == len(values)


def test_repairs_add_rows_once_and_report_extra_ones(spark, tmp_path):
    source = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, v int")
    target = str(tmp_path / "target")
    source.where("k = 'a'").write.parquet(target)
    assert [publishing.append_missing(spark, target, source, "k") for _ in range(2)] == [3, 3]
    assert publishing.repair_until_reconciled(spark, source, target, "k")[-1][3] == 0
    with pytest.raises(publishing.LoadMismatchError):
        publishing.repair_until_reconciled(spark, source.where("k = 'a'"), target, "k")


def test_averages_are_rounded_once(spark):
    amounts = spark.range(20_001).select(F.when(F.col("id") < 1, "101.00").otherwise("1.00").cast("decimal(38,2)").alias("line_revenue"))
    stores = spark.createDataFrame([("S-1", "North", "Avon")], "store_id string, store_name string, city string")
    for sign, mean in ((1, "1.00"), (-1, "-1.00")):
        sales = amounts.select(F.lit("S-1").alias("store_id"), (F.col("line_revenue") * sign).cast("decimal(38,2)").alias("line_revenue"))
        row = reports.revenue_by_store(sales, stores).first()
        assert (row["gross_revenue"], row["avg_transaction_value"]) == (Decimal("20101.00") * sign, Decimal(mean))
    half = spark.createDataFrame([("S-1", Decimal("0.01")), ("S-1", Decimal("0.02"))], "store_id string, line_revenue decimal(38,2)")
    assert reports.revenue_by_store(half, stores).first()["avg_transaction_value"] == Decimal("0.02")


def test_very_long_negative_numbers_are_flagged(spark):
    from tillwise.functions.numbers import sign_of_text

    rows = spark.createDataFrame([("-100000000000000000000",), ("-0.0",), ("0.4",), ("-x",), (None,)], "q string")
    assert [row[0] for row in rows.select(sign_of_text("q")).collect()] == [-1, 0, 1, None, None]


def test_malformed_csv_lines_are_set_aside(spark, tmp_path):
    folder, csv = write_fixture(spark, str(tmp_path / "in")), tmp_path / "csv"
    csv.mkdir()
    for table, columns in RAW_BUSINESS_COLUMNS.items():
        read_raw(spark, folder, table).select(*columns).write.options(**CSV_OPTIONS).csv(f"{csv}/{table}.csv")
    (csv / "inventory.csv" / "extra.csv").write_text(",".join(RAW_BUSINESS_COLUMNS["inventory"]) + "\nP-7,Ink\nP-8,Cup,Home,1,2,3.00,Acme\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_raw(spark, str(csv), "inventory").select("product_id").collect()
    loaded = publishing.load_and_publish(spark, str(csv), str(tmp_path / "out"))
    aside = spark.read.parquet(f"{tmp_path}/out/malformed/inventory").collect()
    assert [(row["source_file"].rsplit("/", 1)[-1], row["line"]) for row in aside] == [("extra.csv", "P-7,Ink")]
    keys = {row["key_value"] for row in serving.published_rows(loaded.store).where("table_name = 'dim_product'").collect()}
    assert keys == {"P-1", "P-2", "P-3", "P-4", "P-8"}


def test_named_tables_show_each_publish_and_never_lose_a_dimension_row(spark, tmp_path, monkeypatch):
    folder, output = write_fixture(spark, str(tmp_path / "in")), str(tmp_path / "out")

    def unknown_keys():
        fact = spark.table("shop.fact_sales")
        return [fact.join(spark.table(f"shop.{t}"), key, "left_anti").count() for t, key in (("dim_store", "store_id"), ("dim_product", "product_id"))]

    seen = []

    def watched(*args):
        point_table(*args)
        seen.append(unknown_keys())

    monkeypatch.setattr(serving, "point_table", watched)
    serving.serve_tables(spark, "shop", publishing.load_and_publish(spark, folder, output).outputs, str(tmp_path / "tables"))
    first = {row["store_id"] for row in spark.table("shop.fact_sales").collect()}
    # S-1 becomes S-9, a store that only the second publish knows
    stores = spark.read.parquet(f"{folder}/store_locations.parquet").replace("S-1", "S-9").collect()
    spark.createDataFrame(stores, RAW_SCHEMAS["store_locations"]).write.mode("overwrite").parquet(f"{folder}/store_locations.parquet")
    serving.serve_tables(spark, "shop", publishing.load_and_publish(spark, folder, output).outputs, str(tmp_path / "tables"))
    session = spark.newSession()
    assert first == {"S-1", "S-2"} and {row["store_id"] for row in session.table("shop.fact_sales").collect()} == {"S-2", "S-9"}
    assert {row["store_id"] for row in session.table("shop.dim_store").collect()} == {"S-2", "S-3", "S-9"}
    assert session.table("shop.stg_sales").count() == 11
    assert seen and all(counts == [0, 0] for counts in seen)


def test_sales_detail_keeps_every_fact_row(spark, tmp_path):
    rows = {row["transaction_id"]: row for row in serving.sales_detail_view(spark, write_fixture(spark, str(tmp_path))).collect()}
    assert set(rows) == {"T1", "T2", "T3", "T4", "T5", "T6", "T7"}
    assert (rows["T3"]["city"], rows["T3"]["product_name"], rows["T3"]["line_revenue"]) == (None, "Soap", Decimal("10.00"))
    assert [rows[t]["line_revenue"] for t in ("T4", "T5", "T6", "T7")] == [None, None, None, Decimal("0.00")]
