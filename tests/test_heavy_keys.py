"""Joins with one dominant key and many rows without one; all rows are made up."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from tillwise.contracts import PRODUCT_COLUMNS, RAW_SCHEMAS
from tillwise.operators.heavy_keys import heavy_keys, mark_known
from tillwise.plans.frames import RetailFrames


@pytest.fixture
def rows(spark):
    """Half of the sales are of one product, a quarter have none; one frequent product is unknown."""
    n = F.col("id")
    product = F.when(n % 2 == 0, "best").when(n % 4 == 1, F.lit(None)).when(n % 40 == 3, "lost").otherwise(F.concat(F.lit("p"), n % 1500))
    return spark.range(40_000).select(n, product.alias("product_id"))


@pytest.fixture
def products(spark):
    return spark.range(0, 1500, 2).select(F.concat(F.lit("p"), "id").alias("product_id")).union(spark.createDataFrame([("best",), ("p3",)], "product_id string"))


def test_heavy_keys_are_found(rows):
    assert {row[0] for row in heavy_keys(rows, "product_id").collect()} == {"best", "lost"}
    assert heavy_keys(rows.limit(0), "product_id").count() == 0


def test_marks_equal_a_plain_join_and_no_task_gets_a_heavy_key(spark, rows, products):
    plain = rows.join(products.withColumn("ok", F.lit(True)), "product_id", "left")
    expected = sorted((row["id"], row["product_id"], row["ok"]) for row in plain.collect())
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}  # shuffle as for large tables
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        marked = mark_known(rows, products, "product_id", "ok", heavy_keys(rows, "product_id"))
        in_tasks = [row["count"] for row in marked.groupBy(F.spark_partition_id()).count().collect()]
        found = sorted((row["id"], row["product_id"], row["ok"]) for row in marked.collect())
        without = sorted((row["id"], row["product_id"], row["ok"]) for row in mark_known(rows, products, "product_id", "ok").collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == without == expected
    assert len(in_tasks) == 8 and max(in_tasks) < 1.2 * median(in_tasks)


def test_sales_are_not_shuffled_to_find_the_few_unknown_products(spark):
    """The product list is too large to broadcast, but only one product that sells is missing there."""
    frames = RetailFrames(spark, "")
    n = F.col("id")
    frames.raw_stores = spark.range(1).selectExpr("'S1' as store_id", "'Main' as store_name", "'Cebu' as city", "'VII' as region")
    frames.raw_inventory = spark.range(20_000).select(F.concat(F.lit("P"), n).alias("product_id"), *(F.lit("5").alias(c) for c in PRODUCT_COLUMNS[1:]))
    texts = {"date": "2025-06-01", "store_id": "S1", "quantity": "1", "unit_price": "2.50", "payment_method": "Cash", "channel": "Online", "customer_type": "Member"}
    product = F.when(n == 7, "lost").when(n == 8, F.lit(None)).otherwise(F.concat(F.lit("P"), n))
    sales = spark.range(100).select(F.concat(F.lit("T"), n % 99).alias("transaction_id"), product.alias("product_id"), *(F.lit(v).alias(c) for c, v in texts.items()), F.lit("a.csv").alias("source_file"), n.cast("int").alias("line_number"), F.timestamp_seconds(n).alias("exported_at"))
    frames.raw_sales = sales.select(*RAW_SCHEMAS["sales_transactions"].names)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        assert "hashpartitioning(_key" not in frames.sales_checked._jdf.queryExecution().executedPlan().toString()
        found = {row["line_number"]: row["reasons"] for row in frames.rejects.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    repeated = ["duplicate_transaction_id"]
    assert found == {0: repeated, 99: repeated, 7: ["unknown_product_id"], 8: ["null_product_id"]}
