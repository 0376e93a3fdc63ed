"""Raw ingest: read files by schema, normalise enums, quarantine bad rows, publish clean tables.

A row is rejected when a single-row rule breaks (required column NULL, enum outside its list,
rating out of range, text too long, invalid JSON). Key and reference problems are reported by
the audit but do not reject rows, since they depend on other rows and tables. Accepted rows
get the declared enum spellings and exact repeats are written once. Everything is written as
one snapshot version and committed only when all tables succeeded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import canonical_enum
from shopflow.operators.integrity import missing_values, orphans, row_rules
from shopflow.schema import DELIVERY_RELATIONSHIPS, DELIVERY_TABLES, ENUMS, TABLE_NAMES, TABLES, primary_key
from shopflow.sources.storage import SnapshotStore, stored

RULES_COLUMN = "rejected_by"


def with_row_rules(df: DataFrame, table: str) -> DataFrame:
    """The table with an array column naming every single-row rule the row breaks."""
    rules = row_rules(table)
    if not rules:
        return df.withColumn(RULES_COLUMN, F.array().cast("array<string>"))
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return df.withColumn(RULES_COLUMN, broken)


def canonical(df: DataFrame, table: str) -> DataFrame:
    """Enum columns rewritten to their declared spelling (already validated)."""
    out = df
    for (t, column), _ in ENUMS.items():
        if t == table:
            out = out.withColumn(column, canonical_enum(F.col(column), t, column))
    return out


def load_raw_tables(spark: SparkSession, raw: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Ingest every raw table into one committed snapshot; per-table read/loaded/quarantined counts.

    The rule column is computed once per table and kept on executor disk for the accepted and
    quarantined writes (a lost block is recomputed from the raw file), and the counts are read
    back from what was written.
    """
    frames, kept = {}, []
    for name in TABLE_NAMES:
        ruled = with_row_rules(raw[name], name).persist(StorageLevel.DISK_ONLY)
        kept.append(ruled)
        frames[name] = canonical(ruled.where(F.size(RULES_COLUMN) == 0).drop(RULES_COLUMN), name).distinct()
        frames[f"quarantine/{name}"] = ruled.where(F.size(RULES_COLUMN) > 0)
    store = SnapshotStore(spark, out_root)
    try:
        version = store.publish(frames)
    finally:
        for df in kept:
            df.unpersist()
    rows = []
    for name in TABLE_NAMES:
        loaded = store.read(name, schema=TABLES[name], version=version).count()
        quarantined = store.read(f"quarantine/{name}", version=version).count()
        rows.append((name, raw[name].count(), loaded, quarantined))
    return spark.createDataFrame(rows, "table_name string, rows_read long, rows_loaded long, rows_quarantined long")


def with_reference_rules(ruled: DataFrame, table: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Adds the references that a row breaks to the rules of ``with_row_rules``."""
    for rel in DELIVERY_RELATIONSHIPS:
        if rel.child == table:
            missing = stored(missing_values(ruled, rel.column, tables[rel.parent], rel.parent_key), "missing_keys")
            broken = F.when(F.col("_v").isNotNull(), F.array(F.lit(f"fk:{rel.column}"))).otherwise(F.array().cast("array<string>"))
            ruled = ruled.join(missing, F.col(rel.column) == F.col("_v"), "left").withColumn(RULES_COLUMN, F.concat(RULES_COLUMN, broken)).drop("_v")
    return ruled


def load_delivery_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Ingest addresses, shipments and product images together; returns every rule broken.

    Unlike the other tables, these also lose rows whose parents are missing. Every row is written
    once, to its table or with the rules it breaks to quarantine. Orders that name an unknown
    address are reported, but not touched.
    """
    frames = {}
    for name in DELIVERY_TABLES:
        ruled = with_reference_rules(with_row_rules(tables[name], name), name, tables)
        frames[name] = canonical(ruled.where(F.size(RULES_COLUMN) == 0).drop(RULES_COLUMN), name)
        frames[f"quarantine/{name}"] = ruled.where(F.size(RULES_COLUMN) > 0)
    store = SnapshotStore(spark, out_root)
    version = store.publish(frames)
    lost = orphans(tables["shop_orders"], "address_id", tables["addresses"], "address_id")
    broken = lost.select(F.lit("shop_orders").alias("table_name"), F.lit("fk:address_id").alias("rule"), F.col("order_id").alias("row_key"))
    for name in DELIVERY_TABLES:
        rows = store.read(f"quarantine/{name}", schema=frames[f"quarantine/{name}"].schema, version=version)
        broken = broken.unionByName(rows.select(F.lit(name).alias("table_name"), F.explode(RULES_COLUMN).alias("rule"), F.col(primary_key(name)).alias("row_key")))
    return broken
