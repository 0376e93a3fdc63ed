"""Removing passages that a corpus has already had, to the byte.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts earlier in the corpus.
Strings are compared by 64-bit hashes of their bytes, first short ones and then, where these
occur more than once, the full length.

The first comparison needs one position in about 35 only: every full-length string is represented
by the short string in it with the least hash, which is the same wherever the string occurs.
Neighbouring positions with the same representative form a run. Runs with equal bytes are
settled as a whole: all but the first are repeats. Only runs that share their representative
and differ otherwise are compared position by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tables import split_by_ids, stored
from shopflow.llm.textbytes import SpanCodes, Texts, as_texts, blocks, pair
from shopflow.operators.maintenance import rank_rows

LENGTH = 100
SHORT = 32
HALF = 64

RUNS = "rank bigint, content bigint, doc_id bigint, start int, positions int, repeated boolean"


def _fixed(codes: SpanCodes, length: int, count: int) -> np.ndarray:
    """Codes of the strings of one length that start at the first ``count`` bytes."""
    start = np.arange(count)
    return codes.of(start, start + length)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in every stretch of ``width``."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def find_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of positions, rank of the representative and content code of every run."""
    n = len(texts.data)
    if n < LENGTH:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    codes = SpanCodes(texts.data)
    short = _fixed(codes, SHORT, n - SHORT + 1)
    left = np.repeat(texts.borders[1:], np.diff(texts.borders)) - np.arange(n)
    at = np.flatnonzero(left >= LENGTH)
    least = _least(short, LENGTH - SHORT + 1)[at]
    new = np.ones(len(at), dtype=bool)
    # A run ends where the representative changes or was left behind.
    new[1:] = (at[1:] != at[:-1] + 1) | (least[1:] != least[:-1]) | (short[at[:-1]] == least[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    return start, count, least[first], codes.of(start, start + count + LENGTH - 1)


def _joined(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of the same owner made one; all sorted by owner and start."""
    if not len(owner):
        return owner, start, end
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    # Spans all reach past their start, so a running maximum over shifted owners is enough.
    shift = owner.astype(np.int64) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    new = np.ones(len(owner), dtype=bool)
    new[1:] = start[1:] + shift[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], start[first], (reach - shift)[last]


def _rank_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``RUNS``. Repeats within a block of texts are settled here, so that frequent runs don't pile up."""
    for batch in batches:
        ids, done = batch.column("doc_id").to_numpy(), 0
        for texts in blocks(as_texts(batch.column("text"))):
            start, count, rank, content = find_runs(texts)
            owner = texts.owner(start)
            doc, begin = ids[done + owner] if len(owner) else np.zeros(0, np.int64), start - texts.borders[owner]
            order = np.lexsort((begin, doc, content))
            again = np.zeros(len(order), dtype=bool)
            again[order[1:]] = content[order[1:]] == content[order[:-1]]
            of, a, b = _joined(owner[again], begin[again], (begin + count + LENGTH - 1)[again])
            known = ids[done + of] if len(of) else np.zeros(0, np.int64)
            once = ~again
            # Settled spans need no partner; a code of their own deals them out evenly.
            codes = pair(known.astype(np.uint64), a.astype(np.uint64))
            columns = [
                np.concatenate([rank[once], codes]).view(np.int64),
                np.concatenate([content[once], codes]).view(np.int64),
                np.concatenate([doc[once], known]).astype(np.int64),
                np.concatenate([begin[once], a]).astype(np.int32),
                np.concatenate([count[once], b - a - LENGTH + 1]).astype(np.int32),
                np.concatenate([np.zeros(int(once.sum()), bool), np.ones(len(a), bool)]),
            ]
            done += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split(" ")[0] for field in RUNS.split(", ")])


def _rank_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of 96 bits for the full-length string at every position in the runs of each text.

    They come from two overlapping halves. Different strings with equal codes are not to be
    expected even among the positions of 100 TB of text.
    """
    for batch in batches:
        ids, runs, done = batch.column("doc_id"), batch.column("runs"), 0
        for texts in blocks(as_texts(batch.column("text"))):
            codes = SpanCodes(texts.data)
            mine = runs.slice(done, len(texts))
            owner = np.repeat(np.arange(len(texts)), mine.value_lengths().to_numpy())
            spans = mine.flatten()
            start, count = spans.field("start").to_numpy().astype(np.int64), spans.field("positions").to_numpy().astype(np.int64)
            before = np.cumsum(count) - count
            place = np.arange(int(count.sum())) - np.repeat(before, count) + np.repeat(start, count)
            owner = np.repeat(owner, count)
            at = place + texts.borders[owner]
            # Rows that share an id may differ in length.
            fits = at + LENGTH <= texts.borders[owner + 1]
            place, owner, at = place[fits], owner[fits], at[fits]
            first, last = codes.of(at, at + HALF), codes.of(at + LENGTH - HALF, at + LENGTH)
            rank, check = pair(first, last).view(np.int64), pair(last, first).astype(np.uint32).view(np.int32)
            doc = ids.slice(done, len(texts)).to_numpy()[owner]
            done += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rank, check, doc, place.astype(np.int32))], ["rank", "check", "doc_id", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, at, removed, found = [], 0, 0, 0
            if spans.is_valid and len(spans):
                start, end = (spans.values.field(name).to_numpy().astype(np.int64) for name in ("start", "end"))
                _, start, end = _joined(np.zeros(len(start), np.int64), start, np.minimum(end, len(data)))
                for a, b in zip(start.tolist(), end.tolist(), strict=True):
                    if a < b:
                        kept.append(data[at:a])
                        at, removed, found = b, removed + b - a, found + 1
            rows.append((len(data), removed, found, b"".join([*kept, data[at:]])))
        sizes, removed, found, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(found, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left, for every document.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document. Matches never
    cross documents. NULL and empty texts have no bytes. The cut may split a character, so
    ``kept`` is binary. NULL ids come first. Rows that share an id are documents of their own, in
    the order of a hash of their texts; equal rows count as one document, and each keeps the same.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    if texts.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return _without_repeats(texts)
    hashed = texts.withColumn("tie", F.xxhash64("text"))
    keys = stored(rank_rows(hashed.select("doc_id", "tie").distinct(), ["doc_id", "tie"], "key"), "document_keys").toDF("id", "of", "key")
    keyed = hashed.join(keys, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("of")))
    cut = _without_repeats(keyed.select(F.col("key").alias("doc_id"), "text").dropDuplicates(["doc_id"])).withColumnRenamed("doc_id", "key")
    return keyed.select("doc_id", "key").join(cut, "key").drop("key")


def _without_repeats(texts: DataFrame) -> DataFrame:
    """``remove_repeated_passages`` for texts that each have an id of their own."""

    runs = texts.mapInArrow(_rank_runs, RUNS).repartition("rank")
    same = Window.partitionBy("rank", "content").orderBy("doc_id", "start")
    near = Window.partitionBy("rank")
    runs = runs.withColumn("nth", F.row_number().over(same)).withColumns({"least": F.min("content").over(near), "most": F.max("content").over(near)})
    runs = runs.withColumn("repeated", F.col("repeated") | (F.col("nth") > 1)).where("repeated OR least < most")
    runs = stored(runs.select("doc_id", "start", "positions", "repeated"), "repeated_runs")

    open_runs = runs.where("NOT repeated").groupBy("doc_id").agg(F.collect_list(F.struct("start", "positions")).alias("runs"))
    open_runs = stored(open_runs, "open_runs")
    some = split_by_ids(texts, "doc_id", open_runs.select("doc_id"))[1].join(open_runs, "doc_id").select("doc_id", "text", "runs")
    positions = some.mapInArrow(_rank_positions, "rank bigint, check int, doc_id bigint, start int")
    again = F.row_number().over(Window.partitionBy("rank", "check").orderBy("doc_id", "start")) > 1
    positions = positions.withColumn("again", again).where("again").select("doc_id", "start", F.lit(1).alias("positions"))

    spans = runs.where("repeated").select("doc_id", "start", "positions").union(positions)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", (F.col("start") + F.col("positions") + LENGTH - 1).alias("end"))).alias("spans"))
    spans = stored(spans, "repeated_spans")
    whole, others = split_by_ids(texts, "doc_id", spans.select("doc_id"))
    whole = whole.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return whole.union(others.join(spans, "doc_id", "left").select("doc_id", "text", "spans")).mapInArrow(_cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
