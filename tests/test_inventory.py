"""The set-based stock decrement equals a row-by-row loop, however the lines are chunked."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators import inventory
from shopflow.schema import TABLES

AS_OF = dt.datetime(2025, 1, 1)
OLD = dt.datetime(2024, 1, 1)


def loop(stock_rows, lines):
    """The trigger, literally: one line at a time in line-id order, floor at zero."""
    state = {p: [s, r, t] for p, s, r, t in stock_rows}
    for _, pid, q in sorted(lines):
        if pid in state:
            s = state[pid]
            s[0] = None if s[0] is None else max(s[0] - q, 0)
            s[1] = None if s[1] is None else max(s[1] - q, 0)
            s[2] = AS_OF
    return sorted((p, *v) for p, v in state.items())


def run(spark, stock_rows, lines):
    stock = spark.createDataFrame(stock_rows, TABLES["stock_levels"])
    new = spark.createDataFrame(lines, "order_item_id long, product_id long, qty int")
    return sorted(tuple(r) for r in inventory.inventory_decrement(stock, new, AS_OF).collect())


def test_examples(spark):
    stock = [(1, 5, 5, OLD), (2, 5, None, OLD), (3, None, 2, OLD), (4, 7, 0, None)]
    lines = [(1, 1, 10), (2, 1, -3), (3, 2, 10), (4, 3, 1), (5, 99, 4)]
    got = run(spark, stock, lines)
    assert got == [(1, 3, 3, AS_OF), (2, 0, None, AS_OF), (3, None, 1, AS_OF), (4, 7, 0, None)]
    assert got == loop(stock, lines)


line_lists = st.lists(
    st.tuples(st.integers(1, 400), st.integers(1, 4), st.integers(-5, 12)),
    min_size=0,
    max_size=40,
    unique_by=lambda x: x[0],
)
counter = st.one_of(st.none(), st.integers(-3, 30))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=line_lists, opening=st.lists(st.tuples(counter, counter), min_size=3, max_size=3))
def test_equals_row_by_row_loop(spark, monkeypatch, lines, opening):
    monkeypatch.setattr(inventory, "LINES_PER_CHUNK", 3)
    stock = [(p + 1, s, r, OLD) for p, (s, r) in enumerate(opening)]
    assert run(spark, stock, lines) == loop(stock, lines)


@pytest.mark.parametrize("per_chunk", [1, 2, 1000])
def test_hot_product_split_into_chunks(spark, monkeypatch, per_chunk):
    monkeypatch.setattr(inventory, "LINES_PER_CHUNK", per_chunk)
    lines = [(i, 1, (7 if i % 3 else -4)) for i in range(1, 60)]
    stock = [(1, 20, 100, OLD)]
    assert run(spark, stock, lines) == loop(stock, lines)
