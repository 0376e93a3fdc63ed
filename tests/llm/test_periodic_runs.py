"""Periodic runs against a search that tries every period; all texts are made up for the test."""

from __future__ import annotations

import random

from shopflow.llm.jobs import summarise_periodic_runs
from shopflow.llm.periodic_runs import find_periodic_runs


def brute_force(words: list[str]) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            to = at
            while to + period < len(words) and words[to] == words[to + period]:
                to += 1
            if to + period - at >= max(6, 4 * period):
                runs.setdefault((at, to + period - at), period)
            at = to + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def made_up_words(rng: random.Random) -> list[str]:
    words = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.choice([1, 5, 6, 7, 30, 150]))
    start, period = rng.randrange(len(words)), rng.randint(1, 9)
    return [words[at] if at < start else words[min(start + (at - start) % period, len(words) - 1)] for at in range(len(words))]


def test_runs_match_a_search_of_all_periods(spark):
    rng = random.Random(2)
    texts = [made_up_words(rng) for _ in range(400)] + [["ab", "ba"] * 3000 + ["x"] + ["ab"] * 5000]
    rows = [(k, rng.choice([" ", "\n", " \t"]).join(words), "clash") for k, words in enumerate(texts)]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string")).collect()
    assert len(found) == len(texts)
    for row in found:
        words, runs = texts[row["doc_id"]], [tuple(run) for run in row["runs"]]
        if len(words) < 1000:
            assert runs == brute_force(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(word for at, word in enumerate(words) if at not in dropped)
    assert [tuple(run) for run in found[-1]["runs"]] == [(0, 6000, 2), (6001, 5000, 1)]


def test_summary_names_the_run_repeated_most_often(spark):
    texts = [None, "", "no run here", "a a a a a a b c b c b c b c b c b c", "a b a b a b a b x c d c d c d c d"]
    rows = summarise_periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) for row in rows] == [
        (0, None, None, None, None), (0, None, None, None, None), (0, None, None, None, None), (2, 0, 6, 1, 6000), (2, 0, 8, 2, 4000),
    ]
    assert rows[0]["runs_sha256"] == rows[2]["runs_sha256"] != rows[3]["runs_sha256"]
    assert summarise_periodic_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0
