"""Jobs that change tables: checkout, deletes and inserts, each published as one snapshot.

Parquet has no transaction across tables, so a change is computed from one input snapshot,
every changed table is written into one new version, and the version is committed only after
all writes succeeded. A failed job leaves no committed change; the input is never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import checkout as co
from shopflow.operators import deletes
from shopflow.operators.accounts import kept_accounts, merge_accounts
from shopflow.operators.maintenance import accepted_rows
from shopflow.schema import RELATIONSHIPS, TABLES
from shopflow.sources.storage import ADDED, SnapshotStore, stored

COUNT_SCHEMA = "table_name string, rows_before long, rows_after long"


def run_checkout(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    requests: DataFrame,
    as_of: str | dt.datetime,
    out_root: str,
) -> tuple[DataFrame, SnapshotStore, str]:
    """Check out every request and publish orders, lines, stock and cart lines together.

    Of orders and their lines only the new ones are written, however long the history is.
    Returns the request outcome (cart_id, order_id or NULL), the store and the new version.
    """
    t = tables
    result = co.checkout(
        requests, t["cart_lines"], t["products"], t["shop_orders"], t["order_lines"], t["stock_levels"], t["addresses"], as_of
    )
    store = SnapshotStore(spark, out_root)
    version = store.publish(
        {
            f"{ADDED}shop_orders": result.new_orders.select(*t["shop_orders"].columns),
            f"{ADDED}order_lines": result.new_lines.select(*t["order_lines"].columns),
            "stock_levels": result.stock_levels,
            "cart_lines": result.cart_lines,
            "checkout_outcome": result.outcome,
        }
    )
    return store.read("checkout_outcome", schema="cart_id long, order_id long", version=version), store, version


def run_insert(
    spark: SparkSession,
    rows: DataFrame,
    table: str,
    tables: Mapping[str, DataFrame],
    as_of: str | dt.datetime,
    out_root: str,
    order_by: str | None = None,
) -> DataFrame:
    """Validate rows or a query's result, store them as additions to a table, and return it with them.

    The table's present rows are not written again. A rejected batch stores nothing.
    """
    parents = {rel.parent: tables[rel.parent] for rel in RELATIONSHIPS if rel.child == table}
    new = accepted_rows(rows, table, tables[table], as_of, order_by, parents)
    store = SnapshotStore(spark, out_root)
    version = store.publish({f"{ADDED}{table}": new})
    return tables[table].unionByName(store.read(f"{ADDED}{table}", schema=TABLES[table], version=version))


def run_merge_accounts(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Merge accounts that share an email or phone; publish the seven changed tables together.

    Returns the account that each one became.
    """
    kept = stored(kept_accounts(tables["accounts"]), "kept_accounts")
    SnapshotStore(spark, out_root).publish(merge_accounts(tables, kept))
    return kept


def _counts(spark: SparkSession, before: Mapping[str, DataFrame], store: SnapshotStore, version: str) -> list[tuple]:
    return [(name, df.count(), store.read(name, schema=TABLES[name], version=version).count()) for name, df in before.items()]


def _without_flag(df: DataFrame) -> DataFrame:
    return df.drop("_cleared") if "_cleared" in df.columns else df


def run_delete_accounts(spark: SparkSession, tables: Mapping[str, DataFrame], user_keys: DataFrame, out_root: str) -> DataFrame:
    """Erase accounts: cascade, clear references, publish the seven tables; per-table counts.

    The key set is materialised once so every table sees the same keys; cleared rows are
    counted with a semi join against it rather than by re-reading the rewritten tables.
    """
    keys = user_keys.select(F.col(user_keys.columns[0]).alias("user_id")).distinct().checkpoint()
    after = deletes.delete_accounts(tables, keys)
    store = SnapshotStore(spark, out_root)
    version = store.publish({name: _without_flag(df) for name, df in after.items()})
    set_null = dict(deletes.ACCOUNT_SET_NULL)
    rows = []
    for name in after:
        n_cleared = deletes.matching(tables[name], set_null[name], keys).count() if name in set_null else 0
        before = tables[name].count()
        written = store.read(name, schema=TABLES[name], version=version).count()
        rows.append((name, before, written, n_cleared))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, rows_cleared long")


def _split_files(table: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, list[str]]:
    """The rows of all files in which ``column`` has one of ``keys``, and the other files' paths."""
    placed = table.select(F.col(column).alias("_key"), F.col("_metadata.file_path").alias("path"))
    hit = placed.join(keys.select(F.col(keys.columns[0]).alias("_key")), "_key", "left_semi")
    paths, all_paths = ({row["path"] for row in rows.select("path").distinct().collect()} for rows in (hit, placed))
    spark = table.sparkSession
    rows = spark.read.schema(table.schema).parquet(*sorted(paths)) if paths else spark.createDataFrame([], table.schema)
    return rows, sorted(all_paths - paths)


def run_delete_addresses(spark: SparkSession, tables: Mapping[str, DataFrame], user_keys: DataFrame, out_root: str) -> DataFrame:
    """Remove the addresses of some accounts and clear them from all orders; per-table counts.

    The new snapshot keeps every file without such rows as it is and writes only the others
    again. The tables must be stored ones.
    """
    addresses, orders = tables["addresses"], tables["shop_orders"]
    removed = stored(deletes.matching(addresses, "user_id", user_keys).select("address_id"), "removed_addresses")
    address_rows, address_files = _split_files(addresses, "address_id", removed)
    order_rows, order_files = _split_files(orders, "address_id", removed)
    store = SnapshotStore(spark, out_root)
    version = store.publish(
        {
            "addresses": deletes.remove(address_rows, "address_id", removed),
            "shop_orders": _without_flag(deletes.clear(order_rows, "address_id", removed)[0]),
        },
        kept_files={"addresses": address_files, "shop_orders": order_files},
    )
    cleared = {"addresses": 0, "shop_orders": deletes.matching(orders, "address_id", removed).count()}
    rows = [(*counts, cleared[counts[0]]) for counts in _counts(spark, {"addresses": addresses, "shop_orders": orders}, store, version)]
    return spark.createDataFrame(rows, f"{COUNT_SCHEMA}, rows_cleared long")


def run_delete_orders(spark: SparkSession, tables: Mapping[str, DataFrame], order_keys: DataFrame, out_root: str) -> DataFrame:
    """Remove orders with their lines and payments; stock stays as it is."""
    keys = order_keys.checkpoint()
    after = deletes.delete_orders(tables, keys)
    store = SnapshotStore(spark, out_root)
    version = store.publish(after)
    return spark.createDataFrame(_counts(spark, {n: tables[n] for n in after}, store, version), COUNT_SCHEMA)


def run_delete_products(spark: SparkSession, tables: Mapping[str, DataFrame], product_keys: DataFrame, out_root: str) -> DataFrame:
    """Remove products and their stock, reviews and views, unless cart or order lines block it."""
    keys = product_keys.checkpoint()
    refused, after = deletes.delete_products(tables, keys)
    names = list(after)
    if refused:
        rows = [(n, c, c, True) for n, c in ((n, tables[n].count()) for n in names)]
    else:
        store = SnapshotStore(spark, out_root)
        version = store.publish(after)
        rows = [(n, b, a, False) for n, b, a in _counts(spark, {n: tables[n] for n in names}, store, version)]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, refused boolean")


def run_delete_categories(
    spark: SparkSession, tables: Mapping[str, DataFrame], category_keys: DataFrame, out_root: str
) -> DataFrame:
    """Remove categories and clear them on their products; per-table counts."""
    keys = category_keys.checkpoint()
    after = deletes.delete_categories(tables, keys)
    store = SnapshotStore(spark, out_root)
    version = store.publish({name: _without_flag(df) for name, df in after.items()})
    rows = []
    for name in ("product_categories", "products"):
        n_cleared = deletes.matching(tables["products"], "category_id", keys).count() if name == "products" else 0
        written = store.read(name, schema=TABLES[name], version=version).count()
        rows.append((name, tables[name].count(), written, n_cleared))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, rows_cleared long")
