"""Whitening and nearest neighbours against direct solutions on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from shopflow.llm import nearest_neighbours
from shopflow.llm.whitening import largest_eigenvectors, whiten

SCHEMA = "vec_id bigint, embedding array<float>, component string, score string"
rng = np.random.default_rng(11)
VECTORS = (rng.standard_normal((300, 12)) * np.linspace(2, 0.3, 12)).astype(np.float32)
ODD = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5, [0.0] * 12]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(k, row.tolist(), "clash", "clash") for k, row in enumerate(VECTORS)]
    rows += [(1000 + k, VECTORS[k % 3].tolist(), None, None) for k in range(40)]
    rows += [(2000 + k, vector, None, None) for k, vector in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_eigenvectors_of_close_eigenvalues():
    turned, _ = np.linalg.qr(rng.standard_normal((50, 50)))
    values = np.concatenate([[1.001, 1.0, 0.999, 0.998], np.linspace(0.99, 0, 46)])
    found, vectors = largest_eigenvectors(lambda columns: turned @ (values[:, None] * (turned.T @ columns)), 50, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.allclose(np.abs((vectors * turned[:, :4]).sum(axis=0)), 1, atol=1e-13)


def test_whitened_components_match_a_direct_solution(table):
    got = whiten(table).toPandas().set_index(["vec_id", "component"]).sort_index()
    numbers = np.floor(256 * VECTORS.astype(float))
    fit = np.unique(np.vstack([numbers, np.zeros((1, 12))]), axis=0)
    n, centre = len(fit), fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - centre).T @ (fit - centre) / n)
    assert len(got) == 4 * (300 + 40 + 1) and set(got["n"]) == {n}
    for component in range(1, 5):
        own = got.xs(component, level="component")
        true = (numbers - centre) @ vectors[:, -component] / np.sqrt(values[-component])
        white = own["whitened"].to_numpy()[:300]
        assert np.allclose(white * np.sign(white @ true), true, atol=1e-10)
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-12)
    sums = fit.sum(axis=0).astype(int).tolist()
    assert got.loc[(7, 1), "deviation"] == sum((n * int(x) - s) ** 2 for x, s in zip(numbers[7], sums))
    assert got["identity_error"].max() < 1e-12


def test_whitening_without_variance_or_rows(spark, table):
    assert whiten(table.where("vec_id < 0")).count() == 0
    assert whiten(table.where("vec_id = 1000 OR vec_id = 0")).count() == 0
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], "vec_id int, embedding array<double>")
    assert [row["component"] for row in whiten(flat).collect()] == [1, 1]


def brute_force(ids, vectors, k):
    scores = vectors.astype(float) @ vectors.astype(float).T
    for at, query in enumerate(ids):
        if query % 20 == 0:
            others = [(-round(scores[at, other], 9), ids[other]) for other in range(len(ids)) if other != at]
            yield query, [row for _, row in sorted(others)[:k]]


def test_most_true_neighbours_are_found_in_order(table):
    ids = [*range(300), *range(1000, 1040)]
    vectors = np.vstack([VECTORS, VECTORS[[k % 3 for k in range(40)]]])
    found = nearest_neighbours.find_nearest(table, "vec_id % 20 = 0", k=20).toPandas()
    assert found.columns.tolist() == ["query_id", "rank", "vec_id", "score"]
    hits = []
    for query, true in brute_force(ids, vectors, 20):
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21))
        order = list(zip(-own["score"], own["vec_id"]))
        assert order == sorted(order) and query not in set(own["vec_id"])
        exact = [float(vectors[ids.index(query)].astype(float) @ vectors[ids.index(row)].astype(float)) for row in own["vec_id"]]
        assert np.allclose(own["score"], exact, rtol=1e-12)
        hits.append(len(set(true) & set(own["vec_id"])) / 20)
    assert np.mean(hits) >= 0.9


def test_few_rows_are_all_found(table):
    few = table.where("vec_id < 15 OR vec_id > 1999")
    found = nearest_neighbours.find_nearest(few, "vec_id % 5 = 0").groupBy("query_id").count().collect()
    assert {row["query_id"]: row["count"] for row in found} == {0: 14, 5: 14, 10: 14}
    for rows in ("vec_id < 0", "vec_id = 0", "vec_id > 1999"):
        assert nearest_neighbours.find_nearest(table.where(rows), "vec_id % 5 = 0").count() == 0
