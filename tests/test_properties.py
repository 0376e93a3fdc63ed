"""Laws that hold for any input: search groups ignore case and accents; ids are exact ranks."""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators import maintenance as m
from shopflow.operators.reports import search_text_groups
from shopflow.schema import TABLES

T = dt.datetime(2024, 12, 1)
WORDS = ["cafe", "café", "Crème", "creme", "naïve", "NAIVE", "plain", "plain ", ""]
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def respell(text: str, how: int) -> str:
    """The same text in another case, with accents stripped, or decomposed (NFD)."""
    if how == 0:
        return text.upper()
    if how == 1:
        return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    if how == 2:
        return unicodedata.normalize("NFD", text)
    return text.title()


@FAST
@given(picks=st.lists(st.tuples(st.sampled_from(WORDS + [None]), st.integers(0, 3)), min_size=1, max_size=25))
def test_respelling_rows_keeps_frequencies(spark, picks):
    original = [(i, None, w, 1, T) for i, (w, _) in enumerate(picks)]
    changed = [(i, None, None if w is None else respell(w, how), 1, T) for i, (w, how) in enumerate(picks)]

    def freqs(rows):
        groups = search_text_groups(spark.createDataFrame(rows, TABLES["search_logs"]))
        return sorted(r["freq"] for r in groups.collect())

    assert freqs(original) == freqs(changed)


@FAST
@given(keys=st.lists(st.integers(-(10**15), 10**15), min_size=1, max_size=60, unique=True), parts=st.integers(1, 6))
def test_ranks_are_exact_for_any_keys(spark, monkeypatch, keys, parts):
    monkeypatch.setattr(m, "ROWS_PER_RANGE", 3)
    rows = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    got = sorted((r["k"], r["rank"]) for r in m.rank_rows(rows, "k").collect())
    assert got == [(k, i + 1) for i, k in enumerate(sorted(keys))]
