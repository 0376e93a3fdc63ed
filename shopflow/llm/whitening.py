"""Whitening of embeddings: their strongest principal components, each scaled to variance 1.

The covariance matrix is never formed. A product with it is a pass over the vectors, which Spark
adds up from its tasks. Jacobi-Davidson needs nothing else: it looks for eigenvectors in a small
subspace (Rayleigh-Ritz), and widens it by corrections that MINRES solves for in a few products
each, outside of what is already found. The corrections of all components share their passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored
from shopflow.llm.vectors import as_matrix, finite_vectors

#: A vector's entry, times this and rounded down, is the whole number that is worked with.
STEPS = 256
ROWS_PER_BLOCK = 8192
#: Residuals that count as zero in double precision, as a share of the largest eigenvalue.
PRECISION = 1e-13
#: Eigenvectors looked for beyond those wanted, so that none is passed over.
SPARE = 2
INNER_STEPS = 4
WIDEST = 40

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Entries as 32-bit whole numbers; those beyond their range become the nearest one in it."""
    return np.clip(np.floor(STEPS * vectors), -(1 << 31), (1 << 31) - 1).astype(np.int32)


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solves one symmetric system for each column of ``right``, all columns in the same products.

    Lanczos vectors ``v`` are turned into search directions ``d`` by plane rotations ``(c, s)``;
    ``left`` is what the rotations leave of the right side. A column that is solved stays as it is.
    """
    over = lambda x, y: np.divide(x, y, out=np.zeros(np.broadcast_shapes(np.shape(x), np.shape(y))), where=y > 0)
    left = np.linalg.norm(right, axis=0)
    v, v_old, d, d_old, x = over(right, left), *(np.zeros_like(right) for _ in range(4))
    beta, (c, s), (c_old, s_old) = np.zeros_like(left), (1.0, 0.0), (1.0, 0.0)
    for _ in range(steps):
        w = product(v) - beta * v_old
        alpha = (v * w).sum(axis=0)
        w -= alpha * v
        following = np.linalg.norm(w, axis=0)
        here = c * alpha - s * c_old * beta
        length = np.hypot(here, following)
        d, d_old = over(v - (c * c_old * beta + s * alpha) * d - s_old * beta * d_old, length), d
        (c, s), (c_old, s_old) = (over(here, length), over(following, length)), (c, s)
        x += left * c * d
        left = -s * left
        v, v_old, beta = over(w, following), v, following
    return x


def largest_eigenvectors(product: Product, length: int, count: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their vectors, by a block form of Jacobi-Davidson.

    ``product`` multiplies a symmetric matrix without negative eigenvalues with some columns.
    """
    count = min(count, length)
    sought = min(count + SPARE, length)
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((length, min(2 * sought, length))))[0]
    image = product(space)
    while True:
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        turn = turn[:, ::-1]
        values, vectors, images = values[::-1][:sought], space @ turn[:, :sought], image @ turn[:, :sought]
        rest = images - vectors * values
        open_ = np.linalg.norm(rest, axis=0) > PRECISION * max(values[0], 0)
        if not open_[:count].any():
            return values[:count], vectors[:, :count]
        if space.shape[1] + open_.sum() > max(WIDEST, 3 * sought):
            kept = turn[:, : 2 * sought]
            space, image = space @ kept, image @ kept
        locked, near, shifts = vectors[:, ~open_], vectors[:, open_], values[open_]

        def outside(columns: np.ndarray) -> np.ndarray:
            columns = columns - locked @ (locked.T @ columns)
            return columns - near * (near * columns).sum(axis=0)

        correction = _minres(lambda t: outside(product(outside(t)) - shifts * outside(t)), -outside(rest[:, open_]), INNER_STEPS)
        for _ in range(2):
            correction /= np.maximum(np.linalg.norm(correction, axis=0), np.finfo(float).tiny)
            correction -= space @ (space.T @ correction)
        basis, kept, _ = np.linalg.svd(correction, full_matrices=False)
        basis = basis[:, kept > 1e-12]
        basis = np.linalg.qr(basis - space @ (space.T @ basis))[0]
        if not basis.shape[1]:
            return values[:count], vectors[:, :count]
        space, image = np.hstack([space, basis]), np.hstack([image, product(basis)])


def _added(table: DataFrame, column: str) -> np.ndarray:
    """The sum of a column of arrays, entry by entry."""
    sums = table.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("total")).toArrow().sort_by("pos")
    return sums.column("total").to_numpy()


@dataclass(frozen=True)
class FitList:
    """Different vectors of a table as stored blocks, their number, and the sum of each entry."""

    blocks: DataFrame
    length: int
    rows: int
    sums: np.ndarray

    def total(self, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``measure`` over all blocks of centred vectors, added up by Spark."""
        length, centre = self.length, self.sums / self.rows

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [measure(np.frombuffer(block.as_buffer(), np.int32).reshape(-1, length) - centre) for batch in batches for block in batch.column(0)]
            if parts:
                yield pa.RecordBatch.from_pydict({"part": [np.sum(parts, axis=0).ravel()]})

        return _added(self.blocks.mapInArrow(add, "part array<double>"), "part")

    def covariance_product(self, columns: np.ndarray) -> np.ndarray:
        return self.total(lambda centred: centred.T @ (centred @ columns)).reshape(columns.shape) / self.rows


def fit_list(rows: DataFrame, length: int) -> FitList:
    """Gathers every different vector of ``rows``, as whole numbers, once."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(as_matrix(batch.column(0), length))
            yield pa.RecordBatch.from_pydict({"code": pa.array([row.tobytes() for row in numbers], pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_pylist()
            blocks = [b"".join(codes[at : at + ROWS_PER_BLOCK]) for at in range(0, len(codes), ROWS_PER_BLOCK)]
            sums = [np.frombuffer(block, np.int32).reshape(-1, length).sum(axis=0, dtype=np.int64) for block in blocks]
            yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.binary()), "sums": pa.array(sums, pa.list_(pa.int64()))})

    blocks = stored(rows.select("embedding").mapInArrow(code, "code binary").distinct().mapInArrow(pack, "block binary, sums array<bigint>"), "fit_list")
    count = blocks.agg(F.sum(F.octet_length("block"))).first()[0] or 0
    return FitList(blocks.select("block"), length, count // (4 * length), _added(blocks, "sums"))


OUTPUT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(table: DataFrame, components: int = 4) -> DataFrame:
    """``OUTPUT`` for every row of ``table`` with a usable ``embedding`` and every component.

    Entries are worked with as whole 256ths. ``n`` different vectors count for the fit, each once.
    ``deviation`` is the exact squared distance of ``n`` times the row's vector from their sum, or
    NULL where it is beyond 64 bits; ``explained`` the component's share of all variance;
    ``identity_error`` how far the covariance of the whitened vectors is from the identity.

    Left out are vectors that are NULL, of unusual length, or not finite throughout, and
    components without variance, which can't be scaled. Rows that share an id stay rows of their
    own. Other columns are ignored.
    """
    rows, length = finite_vectors(table, "embedding")
    if not length:
        return table.sparkSession.createDataFrame([], OUTPUT)
    fit = fit_list(rows, length)
    variance = fit.total(lambda centred: (centred**2).sum(keepdims=True))[0] / fit.rows
    values, vectors = largest_eigenvectors(fit.covariance_product, length, components) if variance else (np.zeros(0), np.zeros((length, 0)))
    varied = values > 1e-12 * variance
    values, scaled = values[varied], vectors[:, varied] / np.sqrt(values[varied])
    count = len(values)
    squares = fit.total(lambda centred: (centred @ scaled).T @ (centred @ scaled)).reshape(count, count) / fit.rows if count else np.zeros((0, 0))
    error = float(np.abs(squares - np.eye(count)).max(initial=0))
    n, sums, shares = fit.rows, fit.sums, values / variance if count else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(as_matrix(batch.column(1), length)).astype(np.int64)
            # Whole numbers wrap around, so that sums that fit 64 bits come out exact.
            away = n * numbers - sums
            exact, about = (away * away).sum(axis=1), ((n * numbers.astype(np.float64) - sums) ** 2).sum(axis=1)
            repeat = lambda column: pa.array(np.repeat(column, count))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(repeat(np.arange(len(numbers)))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(numbers))),
                    repeat(np.full(len(numbers), n)),
                    pa.array(np.repeat(exact, count), mask=np.repeat(about >= 2.0**63 * (1 - 1e-9), count)),
                    pa.array(((numbers - sums / n) @ scaled).ravel()),
                    pa.array(np.tile(shares, len(numbers))),
                    pa.array(np.full(count * len(numbers), error)),
                ],
                names=[field.split(" ")[0] for field in OUTPUT.split(", ")],
            )

    return rows.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(project, OUTPUT)
