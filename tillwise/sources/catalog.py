"""Catalog tables for the staging and model layers.

Parquet tables in Spark's catalog do not keep ``NOT NULL``; the required columns
are therefore recorded as a table property and enforced by the model checks
before any write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tillwise.contracts import ALL_TABLES, TableContract
from tillwise.session import join_path

REQUIRED_PROPERTY = "tillwise.required"


def _ddl(contract: TableContract) -> str:
    defaults = {name: f" DEFAULT {str(value).lower()}" for name, value in contract.defaults.items()}
    return ", ".join(f"`{n}` {t.simpleString()}{defaults.get(n, '')}" for n, t in contract.columns)


def point_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Let a declared table show the Parquet files in ``path``, by one change in the catalog."""
    spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{path}'")


def create_tables(
    spark: SparkSession,
    database: str,
    location: str,
    contracts: tuple[TableContract, ...] = ALL_TABLES,
) -> None:
    """Create the database and each table if absent; running twice changes nothing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for c in contracts:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{c.name}` ({_ddl(c)}) USING parquet "
            f"LOCATION '{join_path(location, c.name)}' "
            f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{','.join(c.required)}')"
        )


def describe_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """One row per table and column, read back from the catalog: position, type, required."""
    rows = []
    for name in names:
        qualified = f"`{database}`.`{name}`"
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        required = set(filter(None, props.get(REQUIRED_PROPERTY, "").split(",")))
        for pos, col in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, pos, col.name, col.dataType, col.name in required))
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("position", IntegerType()),
            StructField("column_name", StringType()),
            StructField("data_type", StringType()),
            StructField("required", BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
