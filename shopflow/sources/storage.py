"""Where jobs write, and how several tables are published together.

Jobs write under the cluster's shared folder named by ``spark.checkpoint.dir``. Outputs are
never overwritten in place: each run writes a new version folder and then creates a commit
marker; readers take the newest committed version. A failed run leaves an uncommitted version
that no reader sees, and nothing written earlier is ever removed.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local session without the setting gets a fresh
    folder of its own; a cluster session without it is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            return existing
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        value = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir() or value
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


BYTES_PER_WRITE_TASK = 256 * 1024 * 1024
#: Spark estimates rows that it knows nothing about at this many bytes or more.
UNKNOWN_SIZE = 1 << 62


def write_tasks(table: DataFrame, bytes_each: int = BYTES_PER_WRITE_TASK) -> int:
    """Tasks for laying out a stored table by key: one per ``bytes_each`` of its files, and at
    least two per core.

    Adaptive execution would merge a small shuffle into one task, which then writes every
    folder's file alone, so such writes fix the count instead. Spark knows the size of stored
    tables from their files; its estimates for joins are far too high, so store those first.
    Rows of unknown size get as many tasks as other shuffles.
    """
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    tasks = -(-size // bytes_each) if size < UNKNOWN_SIZE else int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * table.sparkSession.sparkContext.defaultParallelism, tasks)


def key_tasks(table: DataFrame, bytes_each: int) -> int:
    """Tasks for grouping a table by a key with about as many values as rows: one per
    ``bytes_each`` of the files that it is made from.

    Adaptive execution merges shuffled keys by their compressed size, and a few megabytes of
    those can fill a task's memory once they are grouped.
    """
    leaves = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    if size >= UNKNOWN_SIZE:
        return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-size // bytes_each))


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent runs."""
    return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/shopflow/{job}/{new_run_id()}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written once under the shared folder and read back from there."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_folder_per_value(df: DataFrame, path: str, key: str) -> None:
    """Write ``<path>/<key>=<value>/part-<task>.parquet`` for every value of a whole-number column.

    Meant for very many small folders. On local and mounted disks Spark's own writer starts a
    process for every folder and file to set its permissions, so tasks write the files from Arrow
    batches there; other file systems get Spark's writer. The rows of a value have to lie next to
    each other within a partition, as sorting puts them; a value may span partitions. Files get
    their name once they are complete, so a repeated task replaces its own files.
    """
    _, fs, hpath = _hadoop(df.sparkSession, path)
    if fs.getUri().getScheme() != "file":
        df.write.partitionBy(key).parquet(path)
        return
    root = fs.makeQualified(hpath).toUri().getPath()

    def write(batches):
        import os

        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        task = TaskContext.get()
        name, unfinished = f"part-{task.partitionId():05d}.parquet", f".part-{task.taskAttemptId()}.unfinished"
        folder, writer, written = None, None, 0

        def finish():
            if writer:
                writer.close()
                os.replace(f"{folder}/{unfinished}", f"{folder}/{name}")

        for batch in batches:
            runs = pc.run_end_encode(batch.column(key))
            rows, start = pa.Table.from_batches([batch]).drop_columns([key]), 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                into = f"{root}/{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
                if into != folder:
                    finish()
                    os.makedirs(into, exist_ok=True)
                    folder, writer = into, pq.ParquetWriter(f"{into}/{unfinished}", rows.schema, store_schema=False)
                writer.write_table(rows.slice(start, end - start))
                start = end
            written += batch.num_rows
        finish()
        yield pa.RecordBatch.from_pydict({"written": pa.array([written], pa.int64())})

    df.mapInArrow(write, "written long").agg({"written": "sum"}).collect()


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, content: str = "") -> bool:
    """Create a small file; False if it already exists (creation is the atomic step)."""
    _, fs, hpath = _hadoop(spark, path)
    try:
        out = fs.create(hpath, False)
    except Exception:
        return False
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    return True


def list_names(spark: SparkSession, path: str) -> list[str]:
    _, fs, hpath = _hadoop(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the files matching a glob pattern, sorted."""
    _, fs, hpath = _hadoop(spark, pattern)
    found = fs.globStatus(hpath)
    return sorted(str(s.getPath().getName()) for s in found) if found else []


#: Before a table's name in a version: rows added to that table, which is not written again.
ADDED = "added/"
#: Before a table's name in a version: the files outside of the version that belong to the table.
KEPT = "_kept/"


class SnapshotStore:
    """Versioned multi-table snapshots: ``<root>/v=<version>/<table>`` plus commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/v={version}/{table}"

    def publish(
        self,
        frames: Mapping[str, DataFrame],
        partition_by: Mapping[str, list[str]] | None = None,
        max_records_per_file: int = 5_000_000,
        parallel: int = 4,
        kept_files: Mapping[str, list[str]] | None = None,
        folder_per: Mapping[str, str] | None = None,
    ) -> str:
        """Write every frame into one new version, then commit it. Returns the version.

        ``partition_by`` names the columns that split a table into folders; ``folder_per`` does so
        for one column with very many values, by which the frame is sorted
        (``write_folder_per_value``).

        ``kept_files`` names, for some of the tables, files that stay part of them as they are:
        the frame then holds only the rows of the other files.

        Tables are written by concurrent Spark jobs (up to ``parallel``), so small tables share
        the cluster; the commit marker is created only after every write succeeded.
        """
        version = new_run_id()
        partition_by = partition_by or {}
        for name, paths in (kept_files or {}).items():
            kept = self.spark.createDataFrame([(path,) for path in paths], "path string")
            kept.coalesce(1).write.parquet(self.table_path(version, f"{KEPT}{name}"))

        def write(name: str) -> None:
            if folder_per and name in folder_per:
                return write_folder_per_value(frames[name], self.table_path(version, name), folder_per[name])
            writer = frames[name].write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
            if partition_by.get(name):
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(self.table_path(version, name))

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
            for done in [pool.submit(write, name) for name in frames]:
                done.result()
        if not write_marker(self.spark, f"{self.root}/{COMMITS}/{version}", ",".join(frames)):
            raise RuntimeError(f"version {version} was committed twice")
        return version

    def tables(self, version: str, kind: str = "") -> list[str]:
        """Names of the tables written in one version; with ``ADDED``, of those it adds rows to."""
        return list_names(self.spark, self.table_path(version, kind).rstrip("/"))

    def latest(self) -> str | None:
        versions = list_names(self.spark, f"{self.root}/{COMMITS}")
        return versions[-1] if versions else None

    def read(self, table: str, schema=None, version: str | None = None) -> DataFrame:
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        kept = self.table_path(version, f"{KEPT}{table}")
        paths = [row[0] for row in self.spark.read.parquet(kept).collect()] if exists(self.spark, kept) else []
        return reader.parquet(self.table_path(version, table), *paths)
