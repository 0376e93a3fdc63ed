"""Publishing the shop's tables in the session catalog for SQL users.

Each table becomes an external Parquet table with its declared schema over the files where
it lives, so ``SELECT ... FROM shop.products`` reads the same data the jobs read. Replacing a
definition drops only catalog metadata; a name already held by a managed table (whose drop
would delete data) is refused.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shopflow.schema import TABLES
from shopflow.sources.storage import shared_dir
from shopflow.sources.tables import table_path

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def create_tables(spark: SparkSession, database: str, tables_dir: str) -> list[str]:
    """Define the typed tables in ``database`` over ``tables_dir``; returns their names."""
    if not _NAME.match(database):
        raise ValueError(f"not a plain database name: {database!r}")
    location = f"{shared_dir(spark)}/shopflow/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for name, schema in TABLES.items():
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            kind = spark.catalog.getTable(qualified).tableType
            if kind != "EXTERNAL":
                raise RuntimeError(f"{qualified} is a {kind} table; refusing to replace it")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=table_path(tables_dir, name), source="parquet", schema=schema)
        names.append(qualified)
    return names


def catalog_counts(spark: SparkSession, database: str, tables_dir: str) -> DataFrame:
    """Register the tables and count each through its catalog name."""
    rows = [(q.split(".", 1)[1], spark.table(q).count()) for q in create_tables(spark, database, tables_dir)]
    return spark.createDataFrame(rows, "table_name string, row_count long")
