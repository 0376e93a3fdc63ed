"""Runs of words that repeat themselves, found through a grammar of each text.

Re-Pair replaces pairs of neighbouring symbols that occur more than once by new symbols, until
no pair does; here all pairs that no more frequent pair overlaps are replaced at the same time.
What is left of a text is folded into a binary tree. Every run of a text then lies inside some
symbol, across the border of its two parts. Runs across a border are computed once for each
symbol and carried to all places where it stands; of what was found, runs inside longer ones of
the same period are parts of them and go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.textbytes import Texts, text_function

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Pairs of a symbol and a period looked at together, to bound memory.
PAIRS_AT_ONCE = 1 << 21

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODE = np.uint64(0xD6E8FEB86659FD93)


class Sequence:
    """Word numbers of some texts in a row, with quick comparisons of stretches of them."""

    def __init__(self, words: np.ndarray):
        self.words = words
        powers = np.full(len(words) + 1, _BASE)
        powers[0] = 1
        self._powers = np.cumprod(powers)
        codes = (words.astype(np.uint64) + np.uint64(1)) * _CODE
        codes = (codes ^ (codes >> np.uint64(32))) * _CODE
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes ^ (codes >> np.uint64(29))) * self._powers[:-1], dtype=np.uint64)])

    def _equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        here, there = (self._sums[at + length] - self._sums[at] for at in (left, right))
        return here * self._powers[right - left] == there

    def common(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """Words that agree from ``left`` and ``right`` (the later one) on, or before them, up to ``most``."""
        known, most = np.zeros(len(left), np.int64), most.copy()
        while (open_ := np.flatnonzero(known < most)).size:
            tried = (known[open_] + most[open_] + 1) // 2
            back = 0 if forward else tried
            agree = self._equal(left[open_] - back, right[open_] - back, tried)
            known[open_[agree]] = tried[agree]
            most[open_[~agree]] = tried[~agree] - 1
        return known


def repeated_pairs(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Re-Pair in rounds: the symbols made, where their parts and they begin and end.

    Yields arrays with an entry for each place of a new symbol: its number, and the positions of
    its first word, of its second part and of its end. The last item, with numbers of -1, lists
    the symbols left, with the second part at their end.
    """
    starts = np.arange(len(symbols) + 1)
    made, fresh = int(symbols.max(initial=-1)) + 1, np.ones(max(0, len(symbols) - 1), dtype=bool)
    while True:
        # A pair that occurred once can only become frequent through a new symbol.
        at = np.flatnonzero(fresh)
        _, pair, count = np.unique(symbols[at] * made + symbols[at + 1], return_inverse=True, return_counts=True)
        often = count[pair] > 1
        at, pair = at[often], pair[often]
        if not len(at):
            break
        rank = np.full(len(symbols) + 1, -1)
        rank[at + 1] = count[pair] * len(count) + pair
        mine = rank[at + 1]
        stretch = np.flatnonzero(rank[at] != mine)
        inside = np.arange(len(at)) - np.repeat(stretch, np.diff([*stretch, len(at)]))
        chosen = (rank[at] <= mine) & (rank[at + 2] <= mine) & (inside % 2 == 0)
        taken, pair = at[chosen], pair[chosen]
        yield made + pair, starts[taken], starts[taken + 1], starts[taken + 2]
        again = np.zeros(len(symbols), dtype=bool)
        again[at] = True
        symbols, made = symbols.copy(), made + len(count)
        symbols[taken] = made - len(count) + pair
        again[taken] = True
        again[taken[taken > 0] - 1] = True
        again[np.minimum(taken + 1, len(symbols) - 1)] = True
        stays = np.ones(len(symbols), dtype=bool)
        stays[taken + 1] = False
        symbols, starts, fresh = symbols[stays], starts[np.append(stays, True)], again[stays][:-1]
    yield np.full(len(symbols), -1), starts[:-1], starts[1:], starts[1:]


def folded(starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Joins neighbouring symbols of each text two by two, until one is left of every text."""
    while len(starts):
        first = np.searchsorted(text, text)
        number = np.arange(len(text)) - first
        right = np.flatnonzero(number % 2 == 1)
        if not len(right):
            return
        yield starts[right - 1], starts[right], ends[right]
        ends = ends.copy()
        ends[right - 1] = ends[right]
        stays = number % 2 == 0
        starts, ends, text = starts[stays], ends[stays], text[stays]


def across(sequence: Sequence, low: np.ndarray, border: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs within ``low`` to ``high`` that cross ``border``: symbol, start, end, period.

    Such a run reaches at least a period to one side of the border, so that comparing the words
    at the border with those a period before and after it finds all.
    """
    periods = (high - low) // LEAST_PERIODS
    totals = np.cumsum(periods)
    at = 0
    while at < len(low):
        to = max(at + 1, int(np.searchsorted(totals, (totals[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
        symbol = np.repeat(np.arange(at, to), periods[at:to])
        period = np.arange(len(symbol)) - np.repeat(totals[at:to] - periods[at:to] - (totals[at - 1] if at else 0), periods[at:to]) + 1
        for side in (0, 1):
            # The words compared: at the border and a period before it, or before the border and a period on.
            later = border[symbol] + side * (period - 1)
            fits = (later - period >= low[symbol]) & (later < high[symbol])
            s, q, later = symbol[fits], period[fits], later[fits]
            same = sequence.words[later] == sequence.words[later - q]
            s, q, later = s[same], q[same], later[same]
            start = later - q - sequence.common(later - q, later, later - q - low[s], forward=False)
            end = later + sequence.common(later - q, later, high[s] - later, forward=True)
            long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
            yield s[long], start[long], end[long], q[long]
        at = to


def longest_only(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Runs in order of start and period, without parts of others and multiples of a shorter period."""
    runs = np.unique(np.column_stack([period, start, -end]), axis=0)
    if len(runs):
        # Texts lie one after another, so that a running maximum within a period tells parts.
        reach = -runs[:, 2]
        group = np.cumsum(np.concatenate([[0], runs[1:, 0] != runs[:-1, 0]]))
        shifted = np.maximum.accumulate(reach + group * (reach.max() + 1)) - group * (reach.max() + 1)
        runs = runs[np.concatenate([[True], (runs[1:, 0] != runs[:-1, 0]) | (reach[1:] > shifted[:-1])])]
        order = np.lexsort([runs[:, 0], runs[:, 2], runs[:, 1]])
        runs = runs[order]
        runs = runs[np.concatenate([[True], (runs[1:, 1:] != runs[:-1, 1:]).any(axis=1)])]
        runs = runs[np.lexsort([runs[:, 0], runs[:, 1]])]
    return np.column_stack([runs[:, 1], -runs[:, 2], runs[:, 0]])


def runs_of(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs; ``words`` of different texts have different numbers."""
    sequence, found = Sequence(words), []
    for symbol, low, border, high in repeated_pairs(words):
        if (symbol < 0).all():
            for node in folded(low, high, text[low]):
                found.extend(run[1:] for run in across(sequence, *node))
            break
        order = np.argsort(symbol, kind="stable")
        first = np.flatnonzero(np.diff(symbol[order], prepend=-1))
        places = np.diff([*first, len(order)])
        one = order[first]
        for s, start, end, period in across(sequence, low[one], border[one], high[one]):
            times = places[s]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            moved = low[order[np.repeat(first[s], times) + nth]] - np.repeat(low[one[s]], times)
            found.append((np.repeat(start, times) + moved, np.repeat(end, times) + moved, np.repeat(period, times)))
    return longest_only(*(np.concatenate([run[k] for run in found] or [np.zeros(0, np.int64)]) for k in range(3)))


def _measure(texts: Texts) -> dict[str, object]:
    data = texts.data.tobytes()
    words = [data[a:b].split() for a, b in zip(texts.borders[:-1].tolist(), texts.borders[1:].tolist())]
    counts = np.array([len(each) for each in words], dtype=np.int64)
    flat = [word for each in words for word in each]
    text = np.repeat(np.arange(len(counts)), counts)
    known = pa.array(flat, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    _, numbers = np.unique(text * (known.max(initial=0) + 1) + known, return_inverse=True)
    runs = runs_of(numbers.astype(np.int64), text)

    change = np.zeros(len(flat) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    dropped = np.cumsum(change)[:-1] > 0
    first = np.cumsum(counts) - counts
    shorter = set(text[dropped].tolist())
    kept = [b" ".join(np.array(each, dtype=object)[~dropped[at : at + len(each)]]) if k in shorter else b" ".join(each) for k, (each, at) in enumerate(zip(words, first.tolist()))]

    owner = text[runs[:, 0]]
    structs = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(RUN))
    borders = pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32())
    return {"n_words": counts, "runs": pa.ListArray.from_arrays(borders, structs), "collapsed": pa.array(kept, pa.binary()).cast(pa.string())}


def find_periodic_runs(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are split at white space. A run is a stretch of at least 6 words and 4 periods in which
    words a smallest period apart are the same, and which no neighbouring word prolongs. ``runs``
    lists start, length and period, by start and then by period. ``collapsed`` is the text with
    only the first period of every run, its words joined by spaces. NULL is a text without words;
    rows that share an id stay rows of their own; other columns are left out.
    """
    find = text_function(_measure, SCHEMA)
    found = docs.select("doc_id", find(F.col(text) if isinstance(text, str) else text).alias("found"))
    return found.select("doc_id", "found.*")
