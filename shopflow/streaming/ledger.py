"""Tables that a stream keeps up to date, stored as what each batch changed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import col
from shopflow.streaming.batches import BatchLog


class Ledger:
    """One row per key, the newest written for it, over an opening table.

    Each batch writes only the rows that it changed. Every ``full_every``-th batch also writes
    the whole table, so that readers lay few batches over it. Keys are columns or expressions
    of them; NULL is a key like others.
    """

    def __init__(self, log: BatchLog, name: str, opening: DataFrame, keys: Sequence[str | Column], full_every: int = 16):
        self.log = log
        self.name = name
        self.opening = opening
        self.keys = [col(key) for key in keys]
        self.full_every = max(1, full_every)

    def _named_keys(self) -> list[Column]:
        return [key.alias(f"_key{n}") for n, key in enumerate(self.keys)]

    def only(self, table: DataFrame, others: DataFrame, how: str = "left_semi") -> DataFrame:
        """Rows of ``table`` whose key is in ``others``; with ``left_anti``, the rest."""
        same = reduce(Column.__and__, [key.eqNullSafe(F.col(f"_key{n}")) for n, key in enumerate(self.keys)])
        return table.join(others.select(*self._named_keys()), same, how)

    def _laid_over(self, table: DataFrame, newer: DataFrame) -> DataFrame:
        return self.only(table, newer, "left_anti").unionByName(newer.select(*table.columns))

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The table as it was before a batch, or as it is now."""
        schema = self.opening.schema
        committed = [b for b in self.log.committed_ids() if batch_id is None or b < batch_id]
        base_id = max((b for b in committed if b % self.full_every == 0), default=None)
        base = self.opening if base_id is None else self.log.read_batch(f"{self.name}_full", base_id, schema)
        since = [b for b in committed if base_id is None or b > base_id]
        if not since:
            return base
        changes = self.log.read(f"{self.name}_changes", schema).where(F.col("batch_id").isin(since))
        newest = changes.groupBy(*self._named_keys()).agg(F.max_by(F.struct(*schema.fieldNames()), "batch_id").alias("_row"))
        return self._laid_over(base, newest.select("_row.*"))

    def frames(self, batch_id: int, changed: DataFrame) -> dict[str, DataFrame]:
        """What a batch writes, given its changed rows, one for each key."""
        frames = {f"{self.name}_changes": changed}
        if batch_id % self.full_every == 0:
            frames[f"{self.name}_full"] = self._laid_over(self.before(batch_id), changed)
        return frames
