"""Columns of text as flat UTF-8 byte arrays, so that NumPy handles many texts at once.

Spark hands Arrow batches of rows to a task. ``blocks`` cuts each batch into runs of texts that
fit a fixed number of bytes, which bounds the memory of a task whatever the length of the
texts; only a single text longer than that is handled alone. NULL counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20

#: Space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: What A to Z become in lower case; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Texts:
    """``data[borders[i]:borders[i + 1]]`` is the i-th text."""

    data: np.ndarray
    borders: np.ndarray

    def __len__(self) -> int:
        return len(self.borders) - 1

    def totals(self, marks: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        running = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return running[self.borders[1:]] - running[self.borders[:-1]]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte position."""
        return np.searchsorted(self.borders, positions, side="right") - 1


@dataclass
class Words:
    """Byte spans of the words of some texts, in order, with the text each belongs to."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def first(self, texts: int) -> np.ndarray:
        """Number of the first word of each text, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(texts + 1))


def as_texts(column: pa.Array) -> Texts:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, borders, data = column.buffers()
    borders = np.frombuffer(borders, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[borders[0] : borders[-1]], borders - borders[0])


def blocks(texts: Texts, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Runs of texts, each of at most ``limit`` bytes or a single text."""
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(texts.borders, texts.borders[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        borders = texts.borders[at : to + 1]
        yield Texts(texts.data[borders[0] : borders[-1]], borders - borders[0])
        at = to


def text_function(measure: Callable[[Texts], dict[str, object]], schema: str) -> Callable[[Column], Column]:
    """A column function that gives a struct for every text.

    ``measure`` gets the texts of a block and returns one array per field of ``schema``. Only
    the text goes to Python; all other columns of the table stay in the JVM. The function is
    marked as not deterministic, which keeps Spark from running it again for a later filter.
    """
    names = [field.split(" ")[0] for field in schema.split(", ")]

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [measure(block) for block in blocks(as_texts(column))]
            yield pa.StructArray.from_arrays([pa.concat_arrays([pa.array(part[name]) for part in parts]) if parts else pa.nulls(0) for name in names], names)

    run.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, f"struct<{', '.join(field.replace(' ', ': ', 1) for field in schema.split(', '))}>").asNondeterministic()


def find_words(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Longest runs of bytes that aren't separators, within each text."""
    inside = np.concatenate([[False], ~separators[texts.data], [False]])
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = texts.borders[:-1][np.diff(texts.borders) > 0]
    before[filled] = False
    after[filled[1:] - 1] = False
    inside = inside[1:-1]
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, texts.owner(start))


def mix(codes: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit codes so that every bit depends on all bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit code of an ordered pair of codes."""
    return mix(left * np.uint64(0xC2B2AE3D27D4EB4F) + right + np.uint64(0x165667B19E3779F9))


class SpanCodes:
    """64-bit codes of byte spans: equal bytes give equal codes, wherever they stand."""

    def __init__(self, data: np.ndarray):
        steps = np.full(len(data) + 1, _BASE)
        steps[0] = 1
        back = np.full(len(data) + 1, _BASE_INVERSE)
        back[0] = 1
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * np.cumprod(steps)[:-1], dtype=np.uint64)])
        self._back = np.cumprod(back)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start] + (end - start).astype(np.uint64))


def grouped_order(groups: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable order by (group, code), and for that order, whether a new pair starts."""
    keys = pair(groups.astype(np.uint64), codes)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return order, np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
