"""Reading the shop's tables in their declared schema.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files). Reading always
passes the declared ``StructType``: nothing is inferred, and a file whose physical types
disagree fails loudly instead of silently widening.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schema import TABLE_NAMES, TABLES
from shopflow.sources.storage import ADDED


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections reach the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables(Mapping[str, DataFrame]):
    """One input snapshot: each table is read once and the same DataFrame is reused.

    Reusing the DataFrame pins the file listing taken when it was first read, so every
    operator built from one ``Tables`` sees the same data.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in TABLES:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def replace(self, **frames: DataFrame) -> Tables:
        """A new snapshot with some tables swapped for new DataFrames."""
        merged = {n: self[n] for n in self._frames}
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def only(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}

    def overlay(self, store, version: str | None = None) -> Tables:
        """This snapshot after the change that a version of the store holds.

        Change jobs publish only the tables they changed, and for inserts only the new rows.
        So this must be the snapshot that the change was made from; lay several changes over
        the first one in turn.
        """
        version = version or store.latest()
        written, added = set(store.tables(version)), set(store.tables(version, ADDED))
        changed = {n: store.read(n, schema=TABLES[n], version=version) for n in TABLES if n in written}
        for n in added & set(TABLES):
            changed[n] = self[n].unionByName(store.read(f"{ADDED}{n}", schema=TABLES[n], version=version))
        return self.replace(**changed)


def scan_tables(tables: Mapping[str, DataFrame], names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """Per table: rows as stored and NULL cells over all columns, one aggregate pass each."""
    parts = []
    for name in names:
        df = tables[name]
        nulls = [F.sum(F.col(c).isNull().cast("long")) for c in df.columns]
        null_cells = nulls[0]
        for n in nulls[1:]:
            null_cells = null_cells + n
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(null_cells, F.lit(0)).cast("long").alias("null_cells"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_cells")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
