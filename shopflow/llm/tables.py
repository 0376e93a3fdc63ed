"""Reading the corpus tables, and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.storage import job_dir


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing the rows again, and a lost executor takes
    nothing with it. Columns without a type of their own can't be stored.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Parts of a bitmap that tells which ids are wanted. Each has 32,768 bits, so all take 16 MB.
BITMAPS = 4096


def split_by_ids(table: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``table`` whose ``key`` is not in ``ids`` for sure, and those where it may be.

    ``ids`` has one column. Its values set bits in a bitmap of bounded size, which every task gets.
    So a later join on ``key`` moves few rows without need; the more ids there are, the more rows
    share a bit with one of them by chance. NULL is never in ``ids``.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(BITMAPS * 32768))
    bits = ids.where(F.col(ids.columns[0]).isNotNull()).select(place(F.col(ids.columns[0])).alias("_bit"))
    bitmaps = bits.groupBy((F.expr("_bit div 32768")).alias("_part")).agg(F.expr("bitmap_construct_agg(_bit % 32768)").alias("_bitmap"))
    bitmaps = F.broadcast(stored(bitmaps, "wanted_ids"))
    all_columns = F.struct(*(table[name] for name in table.columns)).alias("_row")
    marked = table.select(all_columns, F.when(table[key].isNotNull(), place(table[key])).alias("_bit"))
    marked = marked.join(bitmaps, F.expr("_bit div 32768") == F.col("_part"), "left")
    octet = F.conv(F.hex(F.substring("_bitmap", F.expr("int(_bit % 32768 div 8) + 1"), F.lit(1))), 16, 10).cast("int")
    wanted = F.coalesce(F.expr("getbit(_octet, int(_bit % 8))") == 1, F.lit(False))
    marked = marked.withColumn("_octet", octet)
    return marked.where(~wanted).select("_row.*"), marked.where(wanted).select("_row.*")
