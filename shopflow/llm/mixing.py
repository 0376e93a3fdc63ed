"""Mixing sources in given proportions, to the word.

Each source gets a target in words. It first repeats all its documents as often as they fit
whole. The rest of the budget goes to some of its documents once more: their number is fixed per
exact document length, in proportion as far as possible, and the last words by a bounded
knapsack over the lengths that are left. Which documents of a length are taken is decided by a
seeded hash of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Words of each source's budget left to the knapsack, whose work grows with them.
KNAPSACK_WORDS = 20_000
#: Hash buckets that a length's documents are ranked in.
BUCKETS = 256


def count_words(text: str = "text") -> F.Column:
    """Runs of characters other than white space; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MAX_REPEATS) -> list[float]:
    """Shares the sum of the sizes by weight, with none above ``most`` times its own size.

    What a full source can't take is shared among the others, again by weight.
    """
    targets = [0.0] * len(sizes)
    budget, open_ = float(sum(sizes)), list(range(len(sizes)))
    while open_:
        total = sum(weights[k] for k in open_)
        full = [k for k in open_ if budget * weights[k] / total > most * sizes[k]]
        if not full:
            for k in open_:
                targets[k] = budget * weights[k] / total
            break
        for k in full:
            targets[k] = float(most * sizes[k])
        budget -= sum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in set(full)]
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, knapsack: int = KNAPSACK_WORDS) -> np.ndarray:
    """How many documents of each length to take so that their words add up to ``budget``.

    The sum never exceeds it, and misses it only where the lengths left can't fill the rest.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    total = int((lengths * counts).sum())
    if budget >= total or not total:
        return counts.copy()
    spread = max(budget - knapsack, 0)
    owed = 0.0
    for k in np.argsort(-lengths):
        if lengths[k]:
            owed += spread * int(lengths[k] * counts[k]) / total
            taken[k] = min(counts[k], int(owed // lengths[k]))
            owed -= int(taken[k] * lengths[k])
    left = budget - int((taken * lengths).sum())

    usable = [k for k in range(len(lengths)) if 0 < lengths[k] <= left and taken[k] < counts[k]]
    inside = (1 << (left + 1)) - 1
    reached = [1]
    for k in usable:
        sums, free, step = reached[-1], min(int(counts[k] - taken[k]), left // int(lengths[k])), 1
        while free:
            step = min(step, free)
            sums |= (sums << (step * int(lengths[k]))) & inside
            free, step = free - step, step * 2
        reached.append(sums)
        if sums >> left & 1:
            break
    rest = reached[-1].bit_length() - 1
    for k, before in reversed(list(zip(usable, reached[:-1], strict=False))):
        while not before >> rest & 1:
            taken[k] += 1
            rest -= int(lengths[k])
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_REPEATS, seed: int = 11) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to documents that have a ``size`` in words.

    ``copies`` says how often the mix takes a document, from 0 to ``most``. Sources take their
    weights in turn, ordered by code point with NULL last. The driver gets one row per source.
    An empty table gives an empty mix; columns of ``docs`` with one of these names are replaced.
    """
    spark = docs.sparkSession
    added = ("source_size", "target", "copies")
    others = [name for name in docs.columns if name.lower() not in added]
    docs = docs.select(*others)

    found = docs.groupBy("source").agg(F.sum("size").alias("words")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    targets = share_targets([row["words"] for row in found], [weights[k % len(weights)] for k in range(len(found))], most)
    plan = []
    for row, target in zip(found, targets, strict=True):
        whole = min(math.floor(target / row["words"]), most) if row["words"] else 0
        plan.append((row["source"], row["words"], target, whole, round(target - whole * row["words"])))
    sources = spark.createDataFrame(plan, "source string, source_size bigint, target double, whole int, rest bigint")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        extra = fit_budget(group["size"].to_numpy(), group["documents"].to_numpy(), int(group["rest"].iloc[0]))
        return pd.DataFrame({"source": group["source"], "size": group["size"], "extra": extra})

    same = lambda left, right, *names: [left[name].eqNullSafe(right[name]) for name in names]
    lengths = docs.groupBy("source", "size").agg(F.count("*").alias("documents"))
    lengths = lengths.join(F.broadcast(sources), same(lengths, sources, "source")).select(lengths["source"], "size", "documents", "rest")
    chosen = lengths.groupBy("source").applyInPandas(fit, "source string, size bigint, extra bigint")

    # Documents of a length are ranked by hash: within a bucket, after all of the buckets before.
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    hashed = docs.withColumns({"_order": order, "_bucket": F.pmod(F.shiftright(order, 32), F.lit(BUCKETS))})
    buckets = hashed.groupBy("source", "size", "_bucket").agg(F.count("*").alias("_documents"))
    before = Window.partitionBy("source", "size").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_documents").over(before), F.lit(0)))
    buckets = buckets.join(chosen, same(buckets, chosen, "source", "size")).select(
        buckets["source"].alias("_source"), buckets["size"].alias("_size"), buckets["_bucket"].alias("_in"), (F.col("extra") - F.col("_before")).alias("_free")
    )
    ranked = hashed.withColumn("_rank", F.row_number().over(Window.partitionBy("source", "size", "_bucket").orderBy("_order", "doc_id")))
    ranked = ranked.join(buckets, ranked["source"].eqNullSafe(buckets["_source"]) & (ranked["size"] == buckets["_size"]) & (ranked["_bucket"] == buckets["_in"]))
    sources = sources.withColumnRenamed("source", "_of")
    return ranked.join(F.broadcast(sources), ranked["source"].eqNullSafe(sources["_of"])).select(
        *(ranked[name] for name in others), "source_size", "target", (F.col("whole") + (F.col("_rank") <= F.col("_free")).cast("int")).alias("copies")
    )
