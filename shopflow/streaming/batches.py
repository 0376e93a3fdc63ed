"""Exactly-once outputs for ``foreachBatch`` micro-batches, and stream sources over tables.

Structured Streaming may run a micro-batch again after a failure, with the same batch id and
the same input. ``BatchLog`` makes each batch's outputs idempotent without deleting anything:
batch ``n`` writes its outputs tagged with a fresh attempt id and then commits by creating the
empty marker ``_commits/<n>.<attempt>``. A batch already committed is skipped; readers only see
committed attempts, so a half-written attempt is invisible. The committed (batch, attempt)
pairs come from one listing of ``_commits``, however long the stream has run. A stream's
checkpoint admits one running query at a time, so a batch is never committed twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from shopflow.schema import FEEDS, TABLES
from shopflow.sources.storage import exists, glob_names, list_names, write_marker, write_tasks
from shopflow.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table or feed read as a file stream with its declared schema.

    A table stored as one file is picked out of its folder by name; a table stored as a
    folder of part files is streamed file by file as files arrive.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema((TABLES | FEEDS)[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_path(self, batch_id: int, attempt: str) -> str:
        return f"{self.root}/_commits/{batch_id:012d}.{attempt}"

    def committed_pairs(self) -> dict[int, str]:
        """Committed batch id to attempt id, from a single listing."""
        pairs: dict[int, str] = {}
        for name in list_names(self.spark, f"{self.root}/_commits"):
            batch, _, attempt = name.partition(".")
            if batch.isdigit() and attempt:
                pairs.setdefault(int(batch), attempt)
        return pairs

    def committed(self, batch_id: int) -> str | None:
        names = glob_names(self.spark, f"{self.root}/_commits/{batch_id:012d}.*")
        return names[0].partition(".")[2] if names else None

    def committed_ids(self) -> list[int]:
        return sorted(self.committed_pairs())

    def path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"

    def write(
        self,
        batch_id: int,
        frames: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> bool:
        """Write and commit a batch's outputs; False (and nothing written) if already committed."""
        if self.committed(batch_id) is not None:
            return False
        attempt = uuid.uuid4().hex
        partition_by = partition_by or {}
        for name, df in frames.items():
            folders = list(partition_by.get(name) or [])
            if folders:
                # Folder values first, then batch and attempt, so a reader can list just the
                # folders it needs; contiguous values per task give one file per folder.
                df = df.repartitionByRange(write_tasks(df), *folders, *[c for c in df.columns if c not in folders][:1])
                tagged = df.withColumn("batch_id", F.lit(batch_id)).withColumn("attempt", F.lit(attempt))
                tagged.write.mode("append").partitionBy(*folders, "batch_id", "attempt").parquet(f"{self.root}/{name}")
            else:
                df.write.mode("errorifexists").parquet(self.path(name, batch_id, attempt))
        return write_marker(self.spark, self._commit_path(batch_id, attempt))

    def read_batch(self, name: str, batch_id: int, schema: StructType | str | None = None) -> DataFrame:
        attempt = self.committed(batch_id)
        if attempt is None:
            raise FileNotFoundError(f"batch {batch_id} is not committed under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name, batch_id, attempt))

    def commits(self) -> DataFrame:
        """Committed (batch_id, attempt) pairs as a small table, one row per batch."""
        return self.spark.createDataFrame(sorted(self.committed_pairs().items()), "batch_id long, attempt string")

    def _full_schema(self, schema: StructType, extra: Sequence[tuple[str, object]]) -> StructType:
        full = StructType(list(schema.fields))
        for col_name, dtype in extra:
            full = full.add(col_name, dtype)
        return full.add("batch_id", LongType()).add("attempt", StringType())

    def _committed_rows(self, full: StructType, paths: list[str], base: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], full).drop("attempt")
        rows = self.spark.read.schema(full).option("basePath", base).parquet(*paths)
        # One row per committed batch: the broadcast side is bounded by the number of batches.
        return rows.join(F.broadcast(self.commits()), ["batch_id", "attempt"], "left_semi").drop("attempt")

    def read(self, name: str, schema: StructType, extra: Sequence[tuple[str, object]] = ()) -> DataFrame:
        """All committed rows of one output; folder columns come back typed."""
        base = f"{self.root}/{name}"
        return self._committed_rows(self._full_schema(schema, extra), [base] if exists(self.spark, base) else [], base)

    def read_folders(
        self,
        name: str,
        schema: StructType,
        column: str,
        values: Sequence[object],
        extra: Sequence[tuple[str, object]] = (),
    ) -> DataFrame:
        """Committed rows of a folder-partitioned output, listing only the folders asked for."""
        base = f"{self.root}/{name}"
        paths = [p for p in (f"{base}/{column}={v}" for v in values) if exists(self.spark, p)]
        return self._committed_rows(self._full_schema(schema, extra), paths, base)


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    timeout_s: float | None = None,
) -> None:
    """Process everything available now through ``handle``, then stop; progress is checkpointed."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
