"""Table maintenance: defaults, generated ids, update stamps and predicate updates and deletes.

Parquet files are immutable, so updates and deletes return the new table as a DataFrame; the
caller writes it as a new snapshot (see ``shopflow.sources.storage``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.buckets import RANGE_COLUMN, add_ranges
from shopflow.functions.columns import timestamp
from shopflow.operators import integrity
from shopflow.schema import AS_OF, DEFAULTS, GENERATED_KEYS, RELATIONSHIPS, TABLES, UNIQUE_KEYS, primary_key

# Rows per range when ranking; one range is ranked by one task.
ROWS_PER_RANGE = 2_000_000


def apply_defaults(rows: DataFrame, table: str, as_of: str | dt.datetime) -> DataFrame:
    """Fill columns the rows omit with the table's defaults (``as_of`` for insert times).

    A column that is present keeps its values, explicit NULLs included. Omitted columns
    without a default become NULL. The result has the table's columns in table order.
    """
    schema = TABLES[table]
    defaults = DEFAULTS.get(table, {})
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = defaults.get(field.name)
        if default == AS_OF:
            value = timestamp(as_of)
        elif default is None:
            value = F.lit(None)
        else:
            value = F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(cols)


def rank_rows(rows: DataFrame, order_by: str | Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Add the exact 1-based rank of each row by ``order_by``, one or several columns, in parallel.

    Each range of rows is ranked by one task, after the row count of all lower ranges. The table
    of these counts has one row per range. NULLs come first, and every row gets a rank. Where
    ``order_by`` tells all rows apart, reruns and other partitionings give the same ranks.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    ranged = add_ranges(rows, keys, ROWS_PER_RANGE)
    earlier = Window.orderBy(RANGE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(RANGE_COLUMN).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(RANGE_COLUMN, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(RANGE_COLUMN).orderBy(*keys))
    return (
        ranged.withColumn("_local", local)
        .join(offsets, RANGE_COLUMN)
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop(RANGE_COLUMN, "_local", "_offset")
    )


def next_id(existing: DataFrame, key: str) -> int:
    """One above the largest existing key, or 1 for an empty table."""
    top = existing.agg(F.max(key)).first()[0]
    return 1 if top is None else int(top) + 1


def assign_ids(
    rows: DataFrame,
    order_by: str | Sequence[str],
    id_col: str,
    start_id: int | None = None,
    existing: DataFrame | None = None,
    existing_key: str | None = None,
) -> DataFrame:
    """Give rows ids ``start + rank - 1``, ranked by ``order_by``; start defaults above ``existing``."""
    if start_id is None:
        if existing is None or existing_key is None:
            start_id = 1
        else:
            start_id = next_id(existing, existing_key)
    ranked = rank_rows(rows, order_by, "_rank")
    return ranked.withColumn(id_col, (F.lit(start_id) + F.col("_rank") - 1).cast("long")).drop("_rank")


def touch_updated_at(
    before: DataFrame,
    after: DataFrame,
    key: str,
    stamp: str,
    as_of: str | dt.datetime,
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Stamp ``stamp`` with ``as_of`` only on rows whose compared columns really changed.

    NULL equals NULL here. Rows that did not change keep the stamp they had before.
    """
    compare = list(compare or [c for c in after.columns if c not in (key, stamp)])
    old = before.select(key, *[F.col(c).alias(f"_old_{c}") for c in compare], F.col(stamp).alias("_old_stamp"))
    joined = after.join(old, key, "left")
    same = None
    for c in compare:
        eq = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = eq if same is None else same & eq
    stamped = F.when(same, F.col("_old_stamp")).otherwise(timestamp(as_of))
    return joined.select(*[stamped.alias(stamp) if c == stamp else F.col(c) for c in after.columns])


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns on rows where ``predicate`` is true; NULL or false leaves the row as is."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is false or NULL; repeated rows are kept as they are."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


class RejectedBatch(ValueError):
    """An insert whose rows break a rule; the whole batch is refused."""

    def __init__(self, table: str, sample: list):
        super().__init__(f"insert into {table} rejected: {sample}")
        self.table = table
        self.sample = sample


def insert_violations(
    new_rows: DataFrame,
    table: str,
    existing: DataFrame,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Rules broken by rows about to be inserted: single-row rules, repeated or clashing keys,
    unique-key clashes (with existing rows or each other) and references to missing parents."""
    key = primary_key(table)
    parts = []
    rules = integrity.row_rules(table)
    if rules:
        parts.append(integrity._rule_per_column(new_rows, table, rules))
    keyed = new_rows.select(F.col(key).alias("_k"))
    clash = keyed.join(existing.select(F.col(key).alias("_k")), "_k", "left_semi")
    repeated = keyed.groupBy("_k").count().where((F.col("count") > 1) | F.col("_k").isNull()).select("_k")
    parts.append(
        clash.unionByName(repeated).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), F.col("_k").cast("long").alias("row_key")
        )
    )
    for t, columns in UNIQUE_KEYS:
        if t != table:
            continue
        exprs = [integrity._key_expr(new_rows, c).alias(f"_u{i}") for i, c in enumerate(columns)]
        names = [f"_u{i}" for i in range(len(columns))]
        present = None
        for c in columns:
            present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
        new_keys = new_rows.where(present).select(F.col(key).alias("row_key"), *exprs)
        old_keys = existing.where(present).select(*exprs)
        hits = new_keys.join(old_keys, names, "left_semi").select("row_key")
        among = new_keys.groupBy(*names).count().where(F.col("count") > 1).drop("count")
        twice = new_keys.join(among, names, "left_semi").select("row_key")
        parts.append(
            hits.unionByName(twice).select(
                F.lit(table).alias("table_name"),
                F.lit("unique:" + ",".join(columns)).alias("rule"),
                F.col("row_key").cast("long"),
            )
        )
    for rel in RELATIONSHIPS:
        if rel.child == table and parents and rel.parent in parents:
            bad = integrity.orphans(new_rows, rel.column, parents[rel.parent], rel.parent_key)
            parts.append(integrity._violations(bad, table, f"fk:{rel.column}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def prepare_rows(
    rows: DataFrame,
    table: str,
    existing: DataFrame,
    as_of: str | dt.datetime,
    order_by: str | None = None,
) -> DataFrame:
    """Rows for a subset of columns made whole: defaults filled and, when the table generates
    its key and the rows lack it, new ids above the existing maximum in ``order_by`` order, by
    default that of all columns."""
    key = primary_key(table)
    if table in GENERATED_KEYS and key not in rows.columns:
        order_by = order_by or rows.columns
        rows = assign_ids(rows, order_by, key, existing=existing, existing_key=key)
    return apply_defaults(rows, table, as_of)


def accepted_rows(
    rows: DataFrame,
    table: str,
    existing: DataFrame,
    as_of: str | dt.datetime,
    order_by: str | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Whole rows to add, made from some of their columns: defaults, new ids, then validation.

    One bad row rejects the batch (``RejectedBatch``). The prepared rows are checkpointed so the
    ids that were validated are the ids returned.
    """
    prepared = prepare_rows(rows, table, existing, as_of, order_by).checkpoint()
    sample = insert_violations(prepared, table, existing, parents).limit(20).collect()
    if sample:
        raise RejectedBatch(table, [tuple(r) for r in sample])
    return prepared


def insert_rows(
    rows: DataFrame,
    table: str,
    existing: DataFrame,
    as_of: str | dt.datetime,
    order_by: str | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The table with ``accepted_rows`` added; ``changes.run_insert`` also stores them."""
    return existing.unionByName(accepted_rows(rows, table, existing, as_of, order_by, parents))


def insert_select(
    query: DataFrame,
    table: str,
    existing: DataFrame,
    as_of: str | dt.datetime,
    order_by: str | None = None,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Append the result of a query under the same default, id and validation rules."""
    return insert_rows(query, table, existing, as_of, order_by, parents)
