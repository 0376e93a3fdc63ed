"""Finding passages of benchmark items in documents.

The search is Wu and Manber's for many patterns at once, with words in place of characters. A
table says for every pair of neighbouring words how far the search may skip ahead because no
pattern can end sooner. Where it may not skip, the last and first words select the patterns to
test, and these are compared word by word. Stretches of text are searched side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored
from shopflow.llm.textbytes import LOWER, SpanCodes, Texts, Words, as_texts, find_words, pair, text_function

WINDOW = 10
#: Bytes of benchmark text searched for at once; a larger benchmark takes several passes.
PATTERN_BYTES = 8 << 20
TABLE_BITS = 18
#: Words that one lane of the search covers.
LANE = 256

#: Everything in ASCII that isn't a digit or a letter in lower case.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[128:] = False
SEPARATORS[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = False


def word_codes(texts: Texts) -> tuple[Words, np.ndarray]:
    lower = Texts(LOWER[texts.data], texts.borders)
    words = find_words(lower, SEPARATORS)
    return words, SpanCodes(lower.data).of(words.start, words.end)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _last_pair(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Code of the two words that end at a position, or of the single word for patterns of one."""
    return pair(codes[at - 1], codes[at]) if length > 1 else pair(codes[at], codes[at])


@dataclass(frozen=True)
class Patterns:
    """Distinct windows of one length, sorted by their last and first words, and their items."""

    words: np.ndarray
    keys: np.ndarray
    skip: np.ndarray
    items: list[list[str]]

    @classmethod
    def build(cls, words: np.ndarray, items: list[str]) -> Patterns:
        length = words.shape[1]
        words, group = np.unique(words, axis=0, return_inverse=True)
        owners: list[set[str]] = [set() for _ in words]
        for k, item in zip(group.ravel(), items, strict=True):
            if item is not None:
                owners[k].add(item)
        skip = np.full(1 << TABLE_BITS, max(length - 1, 1), dtype=np.int64)
        for end in range(min(1, length - 1), length):
            flat = _last_pair(words.T, np.array([end]), length)[0]
            np.minimum.at(skip, _slot(flat), length - 1 - end)
        keys = cls._keys(words.T, length - 1, 0, length)
        order = np.argsort(keys)
        return cls(words[order], keys[order], skip, [sorted(owners[k]) for k in order])

    @staticmethod
    def _keys(codes: np.ndarray, end, start, length: int) -> np.ndarray:
        return pair(_last_pair(codes, end, length), pair(codes[start], codes[start + min(1, length - 1)]))

    def search(self, codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern number of every occurrence within a text."""
        length = self.words.shape[1]
        at = np.arange(0, len(codes), LANE)
        to = np.minimum(at + LANE, len(codes))
        at = np.maximum(at, length - 1)
        ends = []
        while True:
            going = at < to
            at, to = at[going], to[going]
            if not len(at):
                break
            skip = self.skip[_slot(_last_pair(codes, at, length))]
            ends.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        start = end - length + 1
        within = text[start] == text[end]
        start, end = start[within], end[within]
        keys = self._keys(codes, end, start, length)
        pattern, last = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(start := start[(left := pattern < last)]):
            pattern, last = pattern[left], last[left]
            same = (codes[start[:, None] + np.arange(length)] == self.words[pattern]).all(axis=1)
            found.append((start[same], pattern[same]))
            pattern = pattern + 1
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def build_patterns(rows: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[Patterns]:
    """Windows of ``window`` words of every (id, text); a shorter text is one window."""
    words, codes = word_codes(as_texts(pa.array([text for _, text in rows], pa.string())))
    first = words.first(len(rows))
    by_length: dict[int, tuple[list[np.ndarray], list[str | None]]] = {}
    for (item, _), a, b in zip(rows, first[:-1], first[1:], strict=True):
        if b > a:
            length = min(window, b - a)
            windows = np.lib.stride_tricks.sliding_window_view(codes[a:b], length)
            kept, items = by_length.setdefault(int(length), ([], []))
            kept.append(windows)
            items.extend([item] * len(windows))
    return [Patterns.build(np.concatenate(kept), items) for kept, items in by_length.values()]


def _pattern_blocks(benchmark: DataFrame, window: int, limit: int) -> Iterator[list[Patterns]]:
    rows: list[tuple[str | None, str | None]] = []
    size = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        if rows and size + len(text) > limit:
            yield build_patterns(rows, window)
            rows, size = [], 0
        rows.append((item, text))
        size += len(text)
    yield build_patterns(rows, window)


def _find(texts: Texts, patterns: list[Patterns]) -> dict[str, object]:
    words, codes = word_codes(texts)
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for group in patterns:
        start, pattern = group.search(codes, words.text)
        np.add.at(covered, start, 1)
        np.add.at(covered, start + group.words.shape[1], -1)
        for owner, k in set(zip(words.text[start].tolist(), pattern.tolist(), strict=True)):
            items[owner].update(group.items[k])
    hit = np.cumsum(covered[:-1]) > 0
    first = words.first(len(texts))
    joined = np.zeros(len(hit), dtype=bool)
    joined[1:] = hit[1:] & hit[:-1] & (words.text[1:] == words.text[:-1])
    begin = np.flatnonzero(hit & ~joined)
    finish = np.flatnonzero(hit & ~np.append(joined[1:], False)) + 1
    spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
    for a, b in zip(begin.tolist(), finish.tolist(), strict=True):
        owner = int(words.text[a])
        spans[owner].append({"first": a - int(first[owner]), "end": b - int(first[owner])})
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    return {"n_words": np.diff(first), "spans": pa.array(spans, kind), "items": pa.array([list(found) for found in items], pa.list_(pa.string()))}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, limit: int = PATTERN_BYTES) -> DataFrame:
    """Adds ``n_words``, ``n_hit`` and ``items`` to every document.

    Words are runs of digits, letters and characters outside ASCII, in lower case from A to Z.
    ``n_hit`` counts the words inside any window of ``window`` words that a benchmark item also
    has; ``items`` lists the ids of these items as sorted strings. NULL and empty texts have no
    words; windows of items without an id count as hits but aren't listed. Columns of ``docs``
    with one of these names are replaced.
    """
    added = ("n_words", "n_hit", "items")
    others = [name for name in docs.columns if name.lower() not in added]
    found = docs.select(*others)
    schema = "n_words bigint, spans array<struct<first:int,end:int>>, items array<string>"
    results: list[str] = []
    for patterns in _pattern_blocks(benchmark, window, limit):
        if results:
            found = stored(found, "benchmark_passages")
        results.append(f"_found{len(results)}")
        found = found.withColumn(results[-1], text_function(lambda texts, p=patterns: _find(texts, p), schema)("text"))
    spans = F.array_sort(F.flatten(F.array(*(F.col(name)["spans"] for name in results))))
    nothing = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("end"))
    counted = F.aggregate(
        spans,
        nothing,
        lambda sofar, span: F.struct(
            (sofar["words"] + F.greatest(span["end"] - F.greatest(span["first"], sofar["end"]), F.lit(0))).alias("words"),
            F.greatest(sofar["end"], span["end"]).alias("end"),
        ),
    )
    return found.select(
        *others,
        F.col(results[0])["n_words"].alias("n_words"),
        counted["words"].alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(name)["items"] for name in results))))).alias("items"),
    )
