"""Rows that share an id, odd column names and large id sets; all texts are made up for the tests."""

from __future__ import annotations

import random

from shopflow.llm.repeated_passages import remove_repeated_passages
from shopflow.llm.sharding import assign_shards
from shopflow.llm.tables import split_by_ids


def made_up(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("abcdefgh ", k=length))


def test_rows_that_share_an_id_lose_only_repeats(spark):
    rng = random.Random(1)
    passage, unique = made_up(rng, 300), made_up(rng, 400)
    rows = [(1, passage), (5, unique), (5, passage), (7, unique), (7, unique), (None, unique[:150]), (None, None)]
    cut = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in cut)) == [
        (0, 0, 0), (0, 150, 0), (1, 300, 0), (5, 300, 300), (5, 400, 150), (7, 400, 400), (7, 400, 400),
    ]


def test_ids_that_are_wanted_are_never_missed(spark):
    table = spark.range(0, 200_000).selectExpr("IF(id = 5, NULL, id * 977) AS doc_id", "'x' AS _row", "1 AS _bit")
    wanted = table.where("doc_id % 10 = 0").select("doc_id")
    without, maybe = split_by_ids(table, "doc_id", wanted)
    assert without.columns == maybe.columns == table.columns
    assert without.count() + maybe.count() == 200_000 and without.where("doc_id % 10 = 0").count() == 0
    assert maybe.count() < 21_000 and without.where("doc_id IS NULL").count() == 1


def test_shards_are_contiguous_and_nearly_equal(spark):
    rng = random.Random(3)
    rows = [(k // 2 if k % 50 else None, made_up(rng, rng.randint(0, 80)) if k % 7 else None, "a", "b", 1) for k in range(3000)] + [(8, "same", "a", "b", 1)] * 5
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _size string, _range string, size int")
    placed = assign_shards(docs, 7, per_range=400).collect()
    assert sorted(((r["doc_id"] or -1, r["text"] or "", r["_size"], r["_range"]) for r in placed)) == sorted((i or -1, t or "", a, b) for i, t, a, b, _ in rows)
    ordered = sorted(placed, key=lambda r: (r["shard"], r["slot"]))
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in ordered]
    assert ids == sorted(ids)
    for shard in range(7):
        own = [r for r in ordered if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert all(r["size"] == len(r["text"] or "") + 16 for r in own)
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in placed) / 7) <= 2 * 96
