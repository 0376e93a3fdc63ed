"""Clustered writes: tables laid out by their lookup keys so that scans can skip data.

Range partitioning on the lookup keys gives each file a narrow key range, so Parquet min/max
statistics let a filtered scan skip whole files and row groups. Event tables are also split
into one folder per day, which a filter on the day prunes without opening files. Compound
range keys split a hot key (one product with a tenth of all views) over several files. Where
two keys matter alike, their bits are interleaved, which keeps the range of both narrow.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shopflow.schema import INTERLEAVED, LAYOUTS, TABLES
from shopflow.sources.storage import SnapshotStore, write_tasks

DAY_COLUMN = "day"
CODE_COLUMN = "_code"


def interleaved(df: DataFrame, first: str, second: str, bits: int = 12) -> Column:
    """A number that is close for rows that are close in both columns (their bits take turns).

    Each column is cut into equal widths between its smallest and largest value.
    """
    ends = df.agg(*[f(c) for c in (first, second) for f in (F.min, F.max)]).first()
    code = F.lit(0).cast("long")
    for column, low, high, turn in ((first, ends[0], ends[1], 1), (second, ends[2], ends[3], 0)):
        if low is not None:
            cell = F.coalesce(F.width_bucket(F.col(column), F.lit(low), F.lit(high + 1), F.lit(1 << bits)) - 1, F.lit(0))
            for bit in range(bits):
                code = code.bitwiseOR(F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1)), 2 * bit + turn))
    return code


def clustered(df: DataFrame, table: str) -> tuple[DataFrame, list[str]]:
    """The table arranged for its layout, and the folder-partition columns to write by."""
    keys, day_of = LAYOUTS[table]
    if table in INTERLEAVED:
        placed = df.withColumn(CODE_COLUMN, interleaved(df, *keys[:2]))
        return placed.repartitionByRange(write_tasks(df), CODE_COLUMN, *keys).sortWithinPartitions(CODE_COLUMN, *keys).drop(CODE_COLUMN), []
    if day_of is None:
        return df.repartitionByRange(write_tasks(df), *keys).sortWithinPartitions(*keys), []
    with_day = df.withColumn(DAY_COLUMN, F.to_date(day_of))
    order = [DAY_COLUMN, *keys]
    return with_day.repartitionByRange(write_tasks(df), *order).sortWithinPartitions(*order), [DAY_COLUMN]


def clustered_write(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_root: str,
    names: Iterable[str] = tuple(LAYOUTS),
) -> tuple[SnapshotStore, str]:
    """Write each table laid out by its lookup keys into one new committed version."""
    frames, partitions = {}, {}
    for name in names:
        frames[name], partitions[name] = clustered(tables[name], name)
    store = SnapshotStore(spark, out_root)
    return store, store.publish(frames, partition_by=partitions)


def read_clustered(store: SnapshotStore, table: str, version: str | None = None) -> DataFrame:
    """A clustered table read back in its declared columns and types (day folders dropped)."""
    _, day_of = LAYOUTS[table]
    schema = StructType(list(TABLES[table].fields))
    if day_of is not None:
        schema = schema.add(DAY_COLUMN, DateType())
    df = store.read(table, schema=schema, version=version)
    return df.select(*TABLES[table].fieldNames())


def clustered_counts(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write every clustered table and count each one back."""
    store, version = clustered_write(spark, tables, out_root)
    rows = [(name, read_clustered(store, name, version).count()) for name in LAYOUTS]
    return spark.createDataFrame(rows, "table_name string, row_count long")
