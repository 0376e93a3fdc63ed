"""Nearest neighbours by largest inner product, found through multiprobe p-stable hashing.

Each hash projects a vector on a random Gaussian axis and cuts the line into cells of equal
width; a bucket of a hash table is one cell for each of its hashes. A query looks into its own
bucket and then into those around it, in the order in which a neighbour is likeliest to be
there: the fewer and the nearer the cell borders that have to be crossed, the earlier (Lv et al.,
"Multi-Probe LSH", 2007). All candidates of all tables are ranked by their exact inner products.

P-stable hashing finds small distances. One more dimension turns the largest inner product into
the smallest distance: it brings every row to the norm of the longest one, and queries are
scaled to that norm.

How many buckets a query visits is measured, not guessed: for a bounded sample of queries the
true neighbours are found by brute force, and the count is the least that would have reached
``recall`` of them. Rows and queries meet as blocks joined by bucket, so that a crowded bucket is
many rows of the join, which Spark spreads over tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from shopflow.llm.tables import stored
from shopflow.llm.vectors import as_matrix, finite_vectors, norms

TABLES = 2
#: Rows that a bucket should hold on average sets how many hashes make a bucket.
ROWS_PER_BUCKET = 500
#: Most buckets of a table that a query may visit; wider cells are taken where more are needed.
#: Every visit sends the query's vector to a bucket.
MOST_PROBES = 64
#: Queries whose true neighbours are found by brute force to set the number of visits.
SAMPLE_QUERIES = 200
#: Rows that tell each query which scores are too low to be looked at further: at most so many,
#: and one of four.
GUIDE_ROWS = 4096
ROWS_PER_BLOCK = 1024
#: Products of blocks differ from exact ones by less than this share of both norms.
ROUNDING = 1e-9

BLOCKS = "hash_table int, bucket bigint, ids binary, vectors binary, least binary"
FOUND = "query_id bigint, vec_id bigint, score double"


def probing_order(hashes: int, limit: int) -> list[tuple[int, ...]]:
    """Sets of cell borders to cross, likeliest first; border ``j`` is the query's ``j``-th nearest.

    Sets are ordered by the expected sum of squared distances to their borders. No set crosses
    both borders of one cell, which are ``j`` and ``2 * hashes - 1 - j``.
    """
    j, m = np.arange(1, 2 * hashes + 1), hashes
    back = 2 * m + 1 - j
    cost = np.where(j <= m, j * (j + 1) / (4 * (m + 1) * (m + 2)), 1 - back / (m + 1) + back * (back + 1) / (4 * (m + 1) * (m + 2)))
    order, waiting = [()], [(cost[0], (0,))]
    while waiting and len(order) < limit:
        total, borders = heapq.heappop(waiting)
        if all(2 * m - 1 - border not in borders for border in borders):
            order.append(borders)
        last = borders[-1]
        if last + 1 < 2 * m:
            heapq.heappush(waiting, (total - cost[last] + cost[last + 1], (*borders[:-1], last + 1)))
            heapq.heappush(waiting, (total + cost[last + 1], (*borders, last + 1)))
    return order


@dataclass(frozen=True)
class Hashing:
    """Random axes and offsets of all tables; ``width`` is that of a cell, for vectors of norm 1."""

    axes: np.ndarray
    offsets: np.ndarray
    steps: np.ndarray
    longest: float
    width: float
    probes: int = 1

    @classmethod
    def draw(cls, length: int, hashes: int, longest: float, width: float, seed: int = 7) -> Hashing:
        rng = np.random.default_rng(seed)
        steps = rng.integers(1, 1 << 63, (TABLES, hashes), dtype=np.int64)
        return cls(rng.standard_normal((TABLES, hashes, length + 1)), rng.random((TABLES, hashes)), steps, longest, width)

    def _cells(self, points: np.ndarray, table: int) -> np.ndarray:
        return points @ self.axes[table].T / self.width + self.offsets[table]

    def of_rows(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Cell numbers of candidates, one column for each hash."""
        points = vectors / self.longest
        missing = np.sqrt(np.maximum(0, 1 - (points**2).sum(axis=1)))
        return np.floor(self._cells(np.column_stack([points, missing]), table)).astype(np.int64)

    def of_queries(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Cell numbers of queries, and their cells' borders from the nearest to the farthest.

        Borders below the query are numbered from 0, those above it from ``hashes``.
        """
        points = vectors / norms(vectors)[:, None]
        places = self._cells(np.column_stack([points, np.zeros(len(points))]), table)
        cells = np.floor(places)
        below = places - cells
        return cells.astype(np.int64), np.argsort(np.hstack([below, 1 - below]), axis=1, kind="stable")

    def buckets(self, cells: np.ndarray, table: int) -> np.ndarray:
        """One number for each row of cells; a cell further changes it by the hash's step."""
        return (cells * self.steps[table]).sum(axis=1)

    def visits(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The buckets that each query visits, in their order."""
        cells, borders = self.of_queries(vectors, table)
        moves = np.concatenate([-self.steps[table], self.steps[table]])[borders]
        order = probing_order(cells.shape[1], self.probes)
        crossed = np.zeros((len(order), moves.shape[1]), dtype=np.int64)
        for k, chosen in enumerate(order):
            crossed[k, list(chosen)] = 1
        return self.buckets(cells, table)[:, None] + moves @ crossed.T

    def visits_needed(self, queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """For pairs of a query and a row, how many visits pass until a table finds the row."""
        order = {frozenset(borders): k for k, borders in enumerate(probing_order(self.steps.shape[1], MOST_PROBES))}
        least = np.full(len(queries), MOST_PROBES + 1)
        for table in range(TABLES):
            cells, borders = self.of_queries(queries, table)
            apart = self.of_rows(neighbours, table) - cells
            near = np.abs(apart).max(axis=1, initial=0) <= 1
            crossed = np.take_along_axis(np.hstack([apart < 0, apart > 0]), borders, axis=1)
            for k in np.flatnonzero(near):
                least[k] = min(least[k], 1 + order.get(frozenset(np.flatnonzero(crossed[k]).tolist()), MOST_PROBES))
        return least


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Products of paired rows, added in the order of the entries: equal vectors give equal ones."""
    total = np.zeros(len(left))
    for k in range(left.shape[1]):
        total += left[:, k] * right[:, k]
    return total


def _best(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the entries that are among the ``k`` best different rows of their query."""
    order = np.lexsort([row, -score, query])
    new = np.ones(len(order), dtype=bool)
    new[1:] = (query[order][1:] != query[order][:-1]) | (row[order][1:] != row[order][:-1])
    order = order[new]
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _scores(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rounded products of all queries and rows, and for each query what its ``k`` best rows reach."""
    scores = queries @ rows.T
    scores[query_ids[:, None] == row_ids[None, :]] = -np.inf
    least = np.full(len(queries), -np.finfo(np.float64).max)
    if len(rows) > k:
        least = np.maximum(least, np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k] - ROUNDING * norms(queries) * norms(rows).max())
    return scores, least


def _compare(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int, known: np.ndarray | float = -np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the queries and rows of two blocks that are nearest, and exact scores.

    Rounded products pick all rows that could be among the ``k`` best; exact ones decide. Scores
    below ``known`` are of no use to their query.
    """
    scores, least = _scores(queries, query_ids, rows, row_ids, k)
    query, row = np.nonzero(scores >= np.maximum(least, known)[:, None])
    return query, row, inner_products(queries[query], rows[row])


def _unpacked(vectors: pa.Scalar, length: int, count: int) -> np.ndarray:
    """A block's vectors as doubles, whether they were stored in four bytes an entry or in eight."""
    stored_as = np.float32 if len(vectors.as_buffer()) == 4 * length * count else np.float64
    return np.frombuffer(vectors.as_buffer(), stored_as).reshape(count, length).astype(np.float64)


def _packed(hashed: DataFrame, length: int, name: str) -> DataFrame:
    """Rows ``(hash_table, bucket, id, vector, least)`` as blocks, each from one bucket."""

    kind = np.float32 if hashed.schema["vector"].dataType == ArrayType(FloatType()) else np.float64

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, bucket, ids, least = (batch.column(k).to_numpy() for k in (0, 1, 2, 4))
            vectors = as_matrix(batch.column(3), length).astype(kind)
            starts = np.flatnonzero(np.concatenate([[True], (table[1:] != table[:-1]) | (bucket[1:] != bucket[:-1])]))
            starts = np.unique(np.concatenate([starts, np.arange(0, len(ids), ROWS_PER_BLOCK)]))
            ends = [*starts[1:].tolist(), len(ids)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(table[starts], pa.int32()),
                    pa.array(bucket[starts]),
                    *(pa.array([column[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for column in (ids, vectors, least)),
                ],
                names=["hash_table", "bucket", "ids", "vectors", "least"],
            )

    keys = ["hash_table", "bucket"]
    return stored(hashed.repartitionByRange(*keys, "id").sortWithinPartitions(*keys).mapInArrow(pack, BLOCKS), name)


def _meet(blocks: DataFrame, queries: DataFrame, keys: list[str], length: int, k: int) -> DataFrame:
    """The best ``k`` rows for each query from the blocks that it meets, found a batch at a time."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for ids, vectors, query_ids, query_vectors, least in zip(*batch.columns):
                ids, query_ids = np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(query_ids.as_buffer(), np.int64)
                rows, wanted = (_unpacked(v, length, len(n)) for v, n in ((vectors, ids), (query_vectors, query_ids)))
                query, row, score = _compare(wanted, query_ids, rows, ids, k, np.frombuffer(least.as_buffer()))
                best = _best(query, ids[row], score, k)
                found.append((query_ids[query[best]], ids[row[best]], score[best]))
            query, row, score = (np.concatenate(part) for part in zip(*found))
            best = _best(query, row, score, k)
            yield pa.RecordBatch.from_arrays([pa.array(query[best]), pa.array(row[best]), pa.array(score[best])], names=["query_id", "vec_id", "score"])

    asked = queries.select(*keys, F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), "least")
    return blocks.drop("least").join(asked, keys).select("ids", "vectors", "query_ids", "query_vectors", "least").mapInArrow(rank, FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def _fit(rows: DataFrame, queries: DataFrame, length: int, k: int, recall: float) -> tuple[Hashing, pa.Table]:
    """Draws the hashes and sets the number of visits by the true neighbours of sample queries.

    Also returns the rows that guide the queries.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "longest": [norms(as_matrix(batch.column(1), length)).max(initial=0)]})

    size = rows.mapInArrow(measure, "n bigint, longest double").agg(F.sum("n").alias("n"), F.max("longest").alias("longest")).first()
    hashes = max(4, round(np.log2(size["n"] / ROWS_PER_BUCKET)))
    some = lambda table, count: table.orderBy(F.xxhash64("id"), "id").limit(count).toArrow()
    sample, guide = some(queries, SAMPLE_QUERIES), some(rows, min(GUIDE_ROWS, size["n"] // 4))
    wanted, wanted_ids = as_matrix(sample.column("vector").combine_chunks(), length), sample.column("id").to_numpy()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = as_matrix(batch.column(1), length), batch.column(0).to_numpy()
            query, row, score = _compare(wanted, wanted_ids, vectors, ids, k)
            best = _best(query, ids[row], score, k)
            yield pa.RecordBatch.from_arrays([pa.array(query[best]), pa.array(ids[row[best]]), pa.array(score[best]), batch.column(1).take(pa.array(row[best]))], names=["query_id", "vec_id", "score", "vector"])

    scanned = rows.mapInArrow(scan, f"{FOUND}, vector {rows.schema['vector'].dataType.simpleString()}")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = scanned.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "vector").toArrow()
    pairs = wanted[true.column("query_id").to_numpy()], as_matrix(true.column("vector").combine_chunks(), length)

    hashing = Hashing.draw(length, hashes, size["longest"], 0.5)
    while len(pairs[0]):
        needed = np.sort(hashing.visits_needed(*pairs))[max(0, int(np.ceil(recall * len(pairs[0]))) - 1)]
        if needed <= MOST_PROBES:
            return replace(hashing, probes=int(needed)), guide
        hashing = replace(hashing, width=hashing.width * 1.25)
    return hashing, guide


def find_nearest(table: DataFrame, is_query: str, k: int = 20, recall: float = 0.95) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the rows nearest to each query.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition that picks the queries
    from it, and every row of another id is a candidate. ``score`` is the inner product in double
    precision; equal scores rank by id. Left out are vectors that are NULL, zero, of unusual length
    or not finite throughout, and rows without id. Rows that share an id are one candidate, with
    its best score, and one query. Other columns are ignored. ``recall`` is the share of true
    neighbours that the visits should reach; a query that finds fewer than ``k`` rows in them is
    compared with all rows.
    """
    rows, length = finite_vectors(table.where("vec_id IS NOT NULL"), "embedding")
    rows = rows.where(F.exists("embedding", lambda x: x != 0)).select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector"), F.expr(is_query).alias("asks"))
    queries, rows = rows.where("asks").select("id", "vector"), rows.select("id", "vector")
    if queries.isEmpty():
        return table.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    hashing, guide = _fit(rows, queries, length, k, recall)
    guide_ids, guide_vectors = guide.column("id").to_numpy(), as_matrix(guide.column("vector").combine_chunks(), length)

    def place(batches: Iterator[pa.RecordBatch], visiting: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                vectors = as_matrix(part.column(1), length)
                least = np.full(len(vectors), -np.inf)
                if visiting:
                    least = _scores(vectors, part.column(0).to_numpy(), guide_vectors, guide_ids, k)[1]
                for table in range(TABLES):
                    buckets = hashing.visits(vectors, table) if visiting else hashing.buckets(hashing.of_rows(vectors, table), table)[:, None]
                    entry = pa.array(np.repeat(np.arange(len(vectors)), buckets.shape[1]))
                    tables = pa.array(np.full(buckets.size, table, np.int32))
                    yield pa.RecordBatch.from_arrays([tables, pa.array(buckets.ravel()), part.column(0).take(entry), part.column(1).take(entry), pa.array(least).take(entry)], names=["hash_table", "bucket", "id", "vector", "least"])

    placed = f"hash_table int, bucket bigint, id bigint, vector {rows.schema['vector'].dataType.simpleString()}, least double"
    keys = ["hash_table", "bucket"]
    blocks = _packed(rows.mapInArrow(lambda batches: place(batches, False), placed), length, "vector_blocks")
    visits = queries.mapInArrow(lambda batches: place(batches, True), placed).join(blocks.select(*keys).distinct(), keys, "left_semi")
    found = stored(_ranked(_meet(blocks, _packed(visits, length, "query_blocks"), keys, length, k), k), "neighbours")

    enough = min(k, rows.select("id").distinct().limit(k + 1).count() - 1)
    full = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= enough)
    short = queries.join(full, "id", "left_anti").select(F.lit(0).alias("hash_table"), F.lit(0).cast("bigint").alias("bucket"), "id", "vector", F.lit(float("-inf")).alias("least"))
    if enough > 0 and not short.isEmpty():
        more = _ranked(_meet(blocks, _packed(short, length, "query_blocks"), ["hash_table"], length, k), k)
        found = found.join(more.select("query_id").distinct(), "query_id", "left_anti").unionByName(more)
    return found.select("query_id", "rank", "vec_id", "score")
