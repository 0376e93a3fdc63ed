"""Ready-to-run corpus jobs: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    decontamination,
    mixing,
    near_duplicates,
    nearest_neighbours,
    periodic_runs,
    quality_ranking,
    quality_rules,
    repeated_passages,
    secret_scan,
    sharding,
    token_files,
    url_filter,
    whitening,
)
from shopflow.llm.tables import read_corpus, stored
from shopflow.sources.storage import job_dir


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_rules.train_quality_model(docs, read_corpus(spark, tables_dir, "labels"))
    return quality_rules.apply_quality_rules(docs, model).drop("text")


def rank_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from preferences."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_ranking.train_ranking(docs, read_corpus(spark, tables_dir, "labels"))
    rated = stored(quality_ranking.rate_texts(docs, model).drop("text"), "document_strengths")
    return quality_ranking.judge_strengths(rated, model)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page."""
    return url_filter.judge_urls(read_corpus(spark, tables_dir, "pages").select("page_id", "url")).drop("url")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with a checksum of its text."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    placed = sharding.assign_shards(docs.withColumn("text_crc32", checksum), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_corpus(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_corpus(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.count_words().alias("size")), "document_sizes")
    mixed = mixing.mix_sources(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document by kind, with a digest of those that the patterns found."""
    found = secret_scan.find_secrets(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    by_pattern = written(F.filter("secrets", lambda s: s["kind"] != "novel"))
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex", "novel")),
        F.sha2(by_pattern.cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes all documents as token files and returns what the files hold of each."""
    path = job_dir(spark, "token_files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(read_corpus(spark, tables_dir, "documents"), path, tokenizer_file, end_id)
    return token_files.read_tokens(spark.read.schema(token_files.FILE_SCHEMA).parquet(path))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one kept of it."""
    found = near_duplicates.find_near_duplicates(read_corpus(spark, tables_dir, "documents"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once earlier passages are cut, as counts and a digest."""
    cut = repeated_passages.remove_repeated_passages(read_corpus(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its four strongest components, each scaled to variance 1."""
    return whitening.whiten(read_corpus(spark, tables_dir, "embeddings"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours.find_nearest(read_corpus(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeated words, the one repeated most often, and digests.

    ``exponent_milli`` is how often that run repeats its period, in thousandths. The digests are of
    all runs, a line each, and of the text that keeps one period of every run.
    """
    found = periodic_runs.find_periodic_runs(docs)
    oftener = lambda most, run: F.when(run["length"] * most["period"] > most["length"] * run["period"], run).otherwise(most)
    found = found.withColumn("most", F.aggregate("runs", F.try_element_at("runs", F.lit(1)), oftener))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
