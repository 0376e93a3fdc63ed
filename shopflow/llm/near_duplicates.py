"""Finding near-duplicate documents by MinHash.

Texts are compared as sets of word shingles. One permutation of the hash range, cut into equal
parts, gives a signature of minima, and bands of the signature deal the texts into buckets.
Texts with equal sets count as one. In each bucket every text is linked to the smallest id
alone, so candidates grow with the number of texts, not with its square; each candidate is
confirmed on the full sets.

Two texts may be alike and both differ from the texts they were linked to, as copies of one
letter on a common template do. So where a bucket is still split, its texts meet again by their
rarest shingles: similar texts share at least one of these, and every such pair from different
groups is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.components import connected_components
from shopflow.llm.tables import split_by_ids, stored
from shopflow.llm.textbytes import BLOCK_BYTES, LOWER, SpanCodes, Texts, as_texts, blocks, find_words, mix, pair, text_function

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: With these, texts of that similarity share no band in one of 20 million cases.
BINS = 128
BAND_ROWS = 4
#: Shingles are counted in 2 to this power cells. Shared cells cost comparisons, not links.
COUNT_BITS = 22


def shingles(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text, code), sorted by text.

    A shingle is a run of ``length`` words with A to Z in lower case; a text with fewer words
    has all of them as its only shingle, and one without words has none.
    """
    lower = Texts(LOWER[texts.data], texts.borders)
    words = find_words(lower)
    codes = SpanCodes(lower.data).of(words.start, words.end)
    first = words.first(len(texts))
    count = np.diff(first)
    runs = codes.copy()
    for k in range(1, length):
        # The runs of a short text end where it ends.
        more = np.flatnonzero(np.arange(len(codes)) + k < first[1:][words.text])
        runs[more] = pair(runs[more], codes[more + k])
    place = np.arange(len(codes)) - first[:-1][words.text]
    starts = np.flatnonzero(place <= np.maximum(count - length, 0)[words.text])
    owner, runs = words.text[starts], runs[starts]
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (runs[1:] != runs[:-1])
    return owner[new], runs[new]


def signatures(owner: np.ndarray, codes: np.ndarray, texts: int, bins: int = BINS) -> np.ndarray:
    """One-permutation MinHash: the least code in each of ``bins`` equal parts of the hash range.

    An empty part takes over the value of another that isn't empty. Hashing the part's number
    with a growing attempt number picks it, the same way for all texts (optimal densification).
    """
    codes = mix(codes)
    part = (codes >> np.uint64(64 - bins.bit_length() + 1)).astype(np.int64)
    table = np.full((texts, bins), np.iinfo(np.uint64).max, dtype=np.uint64)
    # Codes are not in order within a text, so sort by cell; the first of a cell is the least.
    cell = owner * bins + part
    order = np.lexsort((codes, cell))
    cell, codes = cell[order], codes[order]
    new = np.ones(len(cell), dtype=bool)
    new[1:] = cell[1:] != cell[:-1]
    table.reshape(-1)[cell[new]] = codes[new]
    filled = np.zeros(texts * bins, dtype=bool)
    filled[cell[new]] = True
    filled = filled.reshape(texts, bins)
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    result = table.copy()
    while len(row):
        attempt += 1
        other = (mix(column.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        found = filled[row, other]
        result[row[found], column[found]] = table[row[found], other[found]]
        row, column = row[~found], column[~found]
    return result


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """A code for every band of ``rows`` neighbouring parts."""
    bands = signature.reshape(len(signature), -1, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        keys = pair(keys, bands[:, :, k])
    return keys


def _summary(texts: Texts, length: int) -> dict[str, object]:
    owner, codes = shingles(texts, length)
    n = len(texts)
    keys = band_keys(signatures(owner, codes, n)).view(np.int64)
    count = np.bincount(owner, minlength=n)
    # Two order-free sums over the set tell sets apart.
    ends = np.concatenate([[0], np.cumsum(count)])
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes ^ np.uint64(salt)), dtype=np.uint64)]) for salt in (1, 2)]
    first, second = ((total[ends[1:]] - total[ends[:-1]]).view(np.int64) for total in sums)
    flat = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * keys.shape[1], pa.int32()), pa.array(keys.reshape(-1)))
    return {"n_shingles": count, "set_a": first, "set_b": second, "bands": flat}


def _similar(length: int, percent: int):
    """Column function: whether the shingle sets of two texts are at least so similar."""

    def compare(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in columns:
            left, right = as_texts(left), as_texts(right)
            size = left.borders + right.borders
            at, results = 0, [np.zeros(0, dtype=bool)]
            while at < len(left):
                to = min(max(int(np.searchsorted(size, size[at] + BLOCK_BYTES, side="right")) - 1, at + 1), len(left))
                sets = [shingles(Texts(t.data[t.borders[at] : t.borders[to]], t.borders[at : to + 1] - t.borders[at]), length) for t in (left, right)]
                owner, codes = (np.concatenate(part) for part in zip(*sets, strict=True))
                order = np.lexsort((codes, owner))
                owner, codes = owner[order], codes[order]
                both = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (codes[1:] == codes[:-1])], minlength=to - at)
                all_ = np.bincount(owner, minlength=to - at) - both
                results.append((100 * both >= percent * all_) & (all_ > 0))
                at = to
            yield pa.array(np.concatenate(results))

    compare.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(compare, "boolean").asNondeterministic()


def _cells(codes: np.ndarray) -> np.ndarray:
    return (mix(codes) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _count_shingles(texts: DataFrame, length: int) -> np.ndarray:
    """In how many texts the shingles of each cell occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for block in blocks(as_texts(batch.column("text"))):
                cells, n = np.unique(_cells(shingles(block, length)[1]), return_counts=True)
                total[cells] += n
        cells = np.flatnonzero(total)
        for at in range(0, len(cells), 1 << 16):
            some = cells[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "n"])

    found = texts.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << COUNT_BITS, dtype=np.uint32)
    total[found["cell"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.uint32).max)
    return total


def rarest_shingles(texts: Texts, length: int, percent: int, counts: np.ndarray) -> dict[str, object]:
    """Size of each text's set, and its rarest shingles, the rarest first.

    They are as many as a text that is ``percent`` similar can't all lack. That holds for any
    order that is the same for all texts; with rare ones first, few other texts share them.
    """
    owner, codes = shingles(texts, length)
    order = np.lexsort((codes, counts[_cells(codes)], owner))
    codes = codes[order]
    size = np.bincount(owner, minlength=len(texts))
    left = size[owner] - (np.arange(len(owner)) - (np.cumsum(size) - size)[owner])
    rare = 100 * left >= percent * size[owner]
    borders = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=len(texts)))])
    return {"size": size, "rare": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(codes[rare].view(np.int64)))}


def _across(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` from different components that share a rare shingle and may be similar.

    ``rare`` has ``id``, ``component``, ``size`` and ``rare`` of every text. In each bucket, only
    the texts outside its most frequent component are paired with all others.
    """
    members = rare.select("id", "component", "size", F.posexplode("rare").alias("place", "bucket"))
    members = members.select("id", "component", "size", "bucket", (F.col("size") - F.col("place")).alias("left"))
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    split = stored(split.select("bucket", "main"), "split_buckets")
    members = stored(members.join(split, "bucket"), "split_members")
    others = members.where("component <> main").select("bucket", *(F.col(name).alias(f"_{name}") for name in ("id", "component", "size", "left")))
    # Both sets hold at most what is left from the shared shingle on, if it is the first they share.
    alike = (F.least("left", "_left") * (100 + percent) >= percent * (F.col("size") + F.col("_size"))) & (F.col("component") != F.col("_component"))
    found = members.join(stored(others, "split_members"), "bucket").where(alike)
    return found.select(F.greatest("id", "_id").alias("a"), F.least("id", "_id").alias("b")).distinct()


def _stars(members: DataFrame) -> DataFrame:
    """Links from every member (``id``, ``bucket``) to the smallest id of its bucket."""
    hubs = members.groupBy("bucket").agg(F.min("id").alias("b"), F.max("id").alias("_last")).where("b < _last")
    return members.join(hubs.drop("_last"), "bucket").where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def find_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Texts are linked when their shingle sets share at least ``percent`` of their union;
    ``component_id`` is the smallest id reachable by links. NULL, empty and blank texts have no
    shingles and are linked with nothing. Rows without an id stay apart, with a NULL component;
    rows with equal ids count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    summary = texts.select("doc_id", text_function(lambda block: _summary(block, shingle_words), schema)("text").alias("s")).select("doc_id", "s.*")
    summary = stored(summary, "shingle_summaries")

    linked = summary.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = linked.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"))
    copies = linked.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    copies = stored(copies, "equal_sets")
    distinct = linked.select("doc_id", "bands").join(copies.where("a = b").select(F.col("a").alias("id")).distinct(), F.col("doc_id") == F.col("id"))

    pairs = stored(_stars(distinct.select("id", F.explode("bands").alias("bucket"))), "candidates")
    members = stored(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id"), "candidate_ids")
    compared = stored(split_by_ids(texts, "doc_id", members)[1].join(members, F.col("doc_id") == F.col("id"), "left_semi"), "compared_texts")
    similar = _similar(shingle_words, percent)

    def confirmed(candidates: DataFrame) -> DataFrame:
        left = compared.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
        right = compared.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
        return candidates.join(left, "a").join(right, "b").select("a", "b", similar("left", "right").alias("similar")).where("similar").select("a", "b")

    found = stored(connected_components(stored(confirmed(pairs), "links")), "found_components")

    # A pair never compared shares a bucket whose smallest id is apart from one of the two.
    grouped = pairs
    for end in ("a", "b"):
        grouped = grouped.join(found.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}")), end, "left")
    split = grouped.groupBy("b").agg(F.count("*").alias("n"), F.max(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).alias("split"))
    split = stored(split.where("n > 1 AND split").select("b"), "split_ids")
    still = stored(pairs.join(split, "b").select(F.col("a").alias("doc_id")).distinct(), "open_ids")
    still = split_by_ids(compared, "doc_id", still)[1].join(still, "doc_id", "left_semi")
    counts = _count_shingles(still, shingle_words)
    rare = text_function(lambda block: rarest_shingles(block, shingle_words, percent, counts), "size bigint, rare array<bigint>")
    rare = still.select("doc_id", rare("text").alias("s")).join(found, F.col("doc_id") == F.col("id"), "left")
    rare = stored(rare.select(F.col("doc_id").alias("id"), F.coalesce("component", "doc_id").alias("component"), "s.*"), "rare_shingles")
    last = stored(_across(rare, percent).join(pairs, ["a", "b"], "left_anti"), "candidates")
    more = stored(confirmed(last), "links")

    # Texts with equal sets hang on their smallest id, and so add no chains.
    found = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    ids = copies.join(found, F.col("b") == F.col("id"), "left").groupBy("a").agg(F.min(F.coalesce("component", "b")).alias("component_id"))
    return summary.join(ids, F.col("doc_id") == F.col("a"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
