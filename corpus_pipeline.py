"""From raw documents to training shards, in five stages.

``run`` reads ``documents`` from the tables' folder and passes them through ``STAGES``. Each
stage gets what the one before kept, written as Parquet in the cluster's shared folder.

In every stage a NULL text is one without words, an empty table gives an empty one, and columns
besides ``doc_id``, ``text`` and ``source`` pass through unread, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from shopflow.llm.tables import read_corpus, split_by_ids, stored

SHARDS = 40


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, trained on the labels among them."""
    model = quality_rules.train_quality_model(docs, read_corpus(spark, tables_dir, "labels"))
    return quality_rules.apply_quality_rules(docs.withColumn("_all", F.struct(*docs.columns)), model).where("kept").select("_all.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = near_duplicates.find_near_duplicates(docs)
    others = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near_duplicates")
    alone, maybe = split_by_ids(docs, "doc_id", others)
    return alone.unionByName(maybe.join(others, "doc_id", "left_anti").select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    found = decontamination.find_benchmark_passages(docs.withColumn("_all", F.struct(*docs.columns)), read_corpus(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select("_all.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeats are rows of their own.

    Rows that share an id are taken equally often.
    """
    sized = stored(docs.select("doc_id", "source", mixing.count_words().alias("size")), "document_sizes")
    copies = mixing.mix_sources(sized).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    taken = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its size, shard and place in the shard."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded corpus made from ``documents``."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
