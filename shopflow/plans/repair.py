"""Repair of broken references over a whole snapshot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.integrity import missing_values
from shopflow.schema import DELIVERY_RELATIONSHIPS, RELATIONSHIPS, TABLES, Relationship
from shopflow.sources.storage import SnapshotStore, stored

REPORT_SCHEMA = "table_name string, rows_before long, rows_after long, rows_cleared long"
BROKEN = "broken_references"

REFERENCES: tuple[Relationship, ...] = RELATIONSHIPS + DELIVERY_RELATIONSHIPS


def parents_first() -> list[str]:
    """All tables, each after those that it refers to."""
    ordered: list[str] = []
    while len(ordered) < len(TABLES):
        ordered += [t for t in TABLES if t not in ordered and all(r.parent in ordered for r in REFERENCES if r.child == t)]
    return ordered


def with_broken_references(rows: DataFrame, references: list[Relationship], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Adds an array of the columns whose value is in no row of their parent.

    Only the missing values, each once, are joined to the rows. Rows without a reference are spread
    over the tasks of that join, as many views and searches have no user.
    """
    marks = []
    own_key = rows.columns[0]
    for rel in references:
        mark = f"_no_{rel.column}"
        missing = missing_values(rows, rel.column, parents[rel.parent], rel.parent_key)
        missing = stored(missing.select(F.col("_v").alias(mark), F.lit(0).cast("long").alias("_zero")), "missing_keys")
        spread = F.when(F.col(rel.column).isNull(), F.pmod(F.xxhash64(own_key), F.lit(10_000))).otherwise(0)
        rows = rows.join(missing, (F.col(rel.column) == F.col(mark)) & (spread == F.col("_zero")), "left").drop("_zero")
        marks.append((rel.column, mark))
    broken = F.array(*[F.when(F.col(mark).isNotNull(), F.lit(column)) for column, mark in marks]).cast("array<string>")
    return rows.withColumn(BROKEN, F.array_compact(broken)).drop(*[mark for _, mark in marks])


def repair_references(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Publishes the tables with every reference intact, and returns what that took per table.

    Where deleting the parent would clear a reference, a broken one becomes NULL. Rows with any
    other broken reference go to ``quarantine/<table>``, and references to them break in turn.
    ``cleared/<table>`` keeps the rows with cleared references as they were.
    """
    kept: dict[str, DataFrame] = {}
    frames: dict[str, DataFrame] = {}
    for name in parents_first():
        references = [r for r in REFERENCES if r.child == name]
        clearable = [r.column for r in references if r.on_delete == "set_null"]
        binding = [r.column for r in references if r.on_delete != "set_null"]
        marked = with_broken_references(tables[name], references, kept)
        lost = F.arrays_overlap(BROKEN, F.array(*map(F.lit, binding)).cast("array<string>"))
        columns = [F.when(~F.array_contains(BROKEN, c), F.col(c)).alias(c) if c in clearable else F.col(c) for c in TABLES[name].fieldNames()]
        kept[name] = frames[name] = marked.where(~lost).select(*columns)
        if binding:
            frames[f"quarantine/{name}"] = marked.where(lost)
        if clearable:
            frames[f"cleared/{name}"] = marked.where(~lost & (F.size(BROKEN) > 0))
    store = SnapshotStore(spark, out_root)
    version = store.publish(frames)
    rows_in = lambda part: store.read(part, schema=frames[part].schema, version=version).count() if part in frames else 0
    report = []
    for name in TABLES:
        after = rows_in(name)
        report.append((name, after + rows_in(f"quarantine/{name}"), after, rows_in(f"cleared/{name}")))
    return spark.createDataFrame(report, REPORT_SCHEMA)
