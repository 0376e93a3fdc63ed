"""Search of the catalogue by words, best matches first (BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import text_key
from shopflow.operators.reports import search_text_groups

#: How soon further occurrences of a word stop to count, and how much long texts are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
#: Parts of the catalogue that are searched apart, so that tasks share the products with a common word.
PARTS = 64


def words_of(text: Column) -> Column:
    """Runs of letters, marks and digits, in order."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def with_terms(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replaces ``word`` by ``term``, which is the same for words that differ in case or accents only."""
    return words.join(vocabulary, "word").drop("word")


def search_products(search_logs: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """For every search text the ``limit`` products whose name, brand and description match it best.

    Texts with the same words are answered once, however they are spelled or ordered.
    """
    text = F.concat_ws(" ", "product_name", "brand", "description")
    documents = products.select("product_id", words_of(text).alias("words"))
    searches = search_text_groups(search_logs).where("query_text IS NOT NULL").select("query_text", F.explode(F.array_distinct(words_of(F.col("query_text")))).alias("word"))
    shop = documents.agg(F.count(F.lit(1)).alias("products"), F.avg(F.size("words")).alias("mean_length"))

    found = documents.select("product_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    found = found.groupBy("product_id", "length", "word").agg(F.count(F.lit(1)).alias("times"))
    # Comparing by collation sorts, so it is done once for each distinct word.
    distinct = found.select("word").union(searches.select("word")).distinct()
    vocabulary = distinct.select("word", F.min("word").over(Window.partitionBy(text_key("word"))).alias("term"))
    found = with_terms(found, vocabulary).groupBy("product_id", "length", "term").agg(F.sum("times").alias("times"))
    spread = found.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))

    sets = with_terms(searches, vocabulary).groupBy("query_text").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    wanted = sets.select("terms").distinct().select("terms", F.explode("terms").alias("term"))
    rarity = F.log(1 + (F.col("products") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    weighted = found.join(spread, "term").crossJoin(F.broadcast(shop)).select("term", "product_id", weight.alias("weight"), F.pmod(F.xxhash64("product_id"), F.lit(PARTS)).cast("int").alias("part"))
    # A fixed number of tasks: the inputs are small, but their matches aren't.
    weighted = weighted.repartition(max(PARTS, 2 * products.sparkSession.sparkContext.defaultParallelism), "term", "part")
    everywhere = wanted.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    scored = everywhere.join(weighted, ["term", "part"]).groupBy("terms", "product_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    best = Window.partitionBy("terms").orderBy(F.desc("score"), "product_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return sets.join(ranked, "terms").select("query_text", "rank", "product_id", "score")
