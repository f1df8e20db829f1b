"""Published data for readers: tables queried by name, and one joined sales table for dashboards."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.contracts import DIM_PRODUCT, DIM_STORE, FACT_SALES, MODEL_TABLES, STAGING_TABLES
from tillwise.operators.reports import sales_detail
from tillwise.plans.publishing import ModelStore, load_and_publish
from tillwise.session import join_path, new_run_dir
from tillwise.sources.catalog import create_tables, point_table


def serve_tables(spark: SparkSession, database: str, paths: dict[str, str], location: str) -> None:
    """Let the staging and model tables of ``database`` show the data in ``paths`` (table name to folder).

    The database and its tables are declared under ``location`` if absent. The catalog can
    change only one table at a time, so the dimensions first keep the rows that just the
    earlier fact needs; they lose them once the new fact is shown. Readers therefore find
    the store and product of every fact row at any time, also if this stops half way.
    """
    create_tables(spark, database, location)
    for contract in STAGING_TABLES:
        point_table(spark, database, contract.name, paths[contract.name])
    between = join_path(location, "between", uuid.uuid4().hex[:12])
    for contract in (DIM_STORE, DIM_PRODUCT):
        new, shown = spark.read.parquet(paths[contract.name]), spark.table(f"`{database}`.`{contract.name}`")
        leaving = shown.join(new, list(contract.primary_key), "left_anti")
        both = join_path(between, contract.name)
        new.select(*contract.column_names).unionByName(leaving).write.parquet(both)
        point_table(spark, database, contract.name, both)
    for contract in (FACT_SALES, DIM_STORE, DIM_PRODUCT):
        point_table(spark, database, contract.name, paths[contract.name])


def published_rows(store: ModelStore) -> DataFrame:
    """Every row of the published model as its table, its key and its values as text."""
    parts = []
    for contract in MODEL_TABLES:
        values = F.array(*(F.col(name).cast("string") for name in contract.column_names))
        key = F.col(contract.primary_key[0]).alias("key_value")
        parts.append(store.read(contract.name).select(F.lit(contract.name).alias("table_name"), key, values.alias("row_values")))
    return reduce(DataFrame.unionByName, parts)


def sales_detail_view(spark: SparkSession, folder: str) -> DataFrame:
    """Load, publish and serve all tables by name, then join the sales with their stores and products."""
    run = new_run_dir(spark, "serve")
    database = "tillwise_" + run.rsplit("-", 1)[-1]
    serve_tables(spark, database, load_and_publish(spark, folder, join_path(run, "out")).outputs, join_path(run, "tables"))
    return sales_detail(*(spark.table(f"{database}.{name}") for name in ("fact_sales", "dim_store", "dim_product")))
