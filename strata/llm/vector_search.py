"""Nearest neighbours by inner product with an inverted multi-index.

The two halves of a vector are quantised apart, so that few centroids give many
cells: one for each pair of a first-half and a second-half centroid. A query
walks the pairs from the highest summed inner product down, with a heap, and
the entries of the pairs that it visits are ranked by their exact inner product.

How many pairs to visit depends on the data. It is set on a bounded sample of
queries, whose true neighbours are found by brute force: so many pairs that the
wanted share of them lies inside.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.shipping import ship_by_value
from strata.sources.parquet import read_table

#: Vectors from which the centroids are learned, at most.
SAMPLE = 20_000
#: Queries whose true neighbours decide how many pairs are visited.
PROBED = 256
#: Entries, and queries, that are compared in one task.
BLOCK = 50_000
#: Products held at once.
PRODUCTS = 1 << 22
FOUND = "query_id long, vec_id long, score double"


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable(vector: Column, width: int) -> Column:
    """Whether a vector has ``width`` finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (F.size(vector) == width) & finite & F.exists(vector, lambda x: x != 0)


@dataclass
class Codebooks:
    """The centroids of both halves, and how many vectors lie in each cell (a pair of centroids)."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The closest centroid of each vector's first and second half."""
        halves = np.split(vectors, [self.first.shape[1]], axis=1)
        return tuple((half @ book.T - (book * book).sum(1) / 2).argmax(1) for half, book in zip(halves, (self.first, self.second)))

    def products(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The inner products of each vector's halves with the centroids."""
        width = self.first.shape[1]
        return vectors[:, :width] @ self.first.T, vectors[:, width:] @ self.second.T

    def visited(self, first: np.ndarray, second: np.ndarray, pairs: int, entries: int) -> Iterator[tuple[int, int]]:
        """The cells of one query by falling summed product: ``pairs`` that hold vectors, more if these hold under ``entries``.

        The heap holds the best cell not yet visited of each first centroid that has been reached.
        """
        rows, columns = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
        high, wide = (-first[rows]).tolist(), (-second[columns]).tolist()
        heap = [(high[0] + wide[0], 0, 0)]
        while heap and (pairs > 0 or entries > 0):
            _, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (high[i + 1] + wide[0], i + 1, 0))
            if j + 1 < len(columns):
                heapq.heappush(heap, (high[i] + wide[j + 1], i, j + 1))
            if held := self.counts[rows[i], columns[j]]:
                pairs, entries = pairs - 1, entries - held
                yield rows[i], columns[j]


def centroids(vectors: np.ndarray, count: int, seed: int = 5, rounds: int = 12) -> np.ndarray:
    """At most ``count`` centroids by k-means; a centroid that loses all its vectors starts anew at one of them."""
    draw = np.random.default_rng(seed)
    distinct = np.unique(vectors, axis=0)
    found = distinct[draw.choice(len(distinct), min(count, len(distinct)), replace=False)]
    for _ in range(rounds):
        owner = (vectors @ found.T - (found * found).sum(1) / 2).argmax(1)
        sizes = np.bincount(owner, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, owner, vectors)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], vectors[draw.integers(len(vectors), size=len(found))])
    return found


def best_entries(queries: np.ndarray, query_ids: np.ndarray, entries: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, entry and product of each query's ``k`` best entries, itself left out; a few more where products are almost equal."""
    found = []
    for at in range(0, len(queries), step := max(1, PRODUCTS // max(1, len(entries)))):
        products = queries[at:at + step] @ entries.T
        products[query_ids[at:at + step, None] == ids] = -np.inf
        if len(ids) > k:
            last = np.partition(products, -k, axis=1)[:, -k]
            products[products < (last - 1e-9 * np.abs(last))[:, None]] = -np.inf
        found.append(np.stack(np.nonzero(products > -np.inf)) + [[at], [0]])
    query, entry = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    # summed in the same order for every pair, so that equal vectors have equal products
    return query, entry, (queries[query] * entries[entry]).sum(1)


def without_late_copies(entries: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of all entries but those that have over ``k`` equal vectors with smaller ids and so are in no result."""
    _, same = np.unique(entries, axis=0, return_inverse=True)
    order = np.lexsort((ids, same.reshape(-1)))
    ranked = same.reshape(-1)[order]
    return np.sort(order[np.arange(len(order)) - np.searchsorted(ranked, ranked) <= k])


def cut(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of each query's ``k`` highest scores, equal ones by smaller id."""
    order = np.lexsort((ids, -scores, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def highest(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest rows with their ``rank``, equal scores by smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def add_cells(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``first`` and ``second``, the centroids of a vector's halves."""
    first, second = books.first, books.second

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = Codebooks(first, second)
        for batch in batches:
            cells = shared.nearest(as_matrix(batch.column("vector"))) if batch.num_rows else ([], [])
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int32()) for c in cells)], [*batch.schema.names, "first", "second"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, first int, second int")


def pairs_needed(placed: DataFrame, queries: DataFrame, books: Codebooks, k: int, recall: float) -> int:
    """So many pairs that ``recall`` of the true neighbours of at most PROBED queries lie in them."""
    chosen = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBED).toArrow()
    if not len(chosen):
        return 1
    probes, probe_ids = as_matrix(chosen["vector"]), chosen["vec_id"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["place", "score", "vec_id", "first", "second"]
        best = [np.zeros(0)] * len(names)
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("vec_id").to_numpy()
                query, entry, scores = best_entries(probes, probe_ids, as_matrix(batch.column("vector")), ids, k)
                new = [query, scores, ids[entry], *(batch.column(n).to_numpy()[entry] for n in names[3:])]
                best = [np.concatenate([a.astype(b.dtype), b]) for a, b in zip(best, new)]
                kept = cut(best[0], best[2], best[1], k)
                best = [b[kept] for b in best]
        kinds = [pa.int64(), pa.float64(), pa.int64(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(b, kind) for b, kind in zip(best, kinds)], names)

    near = placed.mapInArrow(run, "place long, score double, vec_id long, first int, second int")
    near = highest(near.withColumnRenamed("place", "query_id"), k).select("query_id", "first", "second").toArrow()
    if not len(near):
        return 1
    first, second = books.products(probes)
    before = []
    for at, i, j in zip(*(near[n].to_numpy() for n in near.column_names)):
        sums = first[at][:, None] + second[at]
        before.append(((sums >= sums[i, j]) & (books.counts > 0)).sum())
    return int(np.quantile(before, recall, method="higher"))


def walk(queries: DataFrame, books: Codebooks, pairs: int, k: int) -> DataFrame:
    """A row for each query and first centroid that it visits, with the second ones visited there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000))):
            owner, firsts, seconds = [], [], []
            for at, products in enumerate(zip(*books.products(as_matrix(batch.column("vector"))))):
                rows: dict[int, list[int]] = {}
                for i, j in books.visited(*products, pairs, k + 1):
                    rows.setdefault(i, []).append(j)
                owner += [at] * len(rows)
                firsts += rows
                seconds += rows.values()
            chosen = batch.take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*chosen.columns, pa.array(firsts, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))], ["query_id", "vector", "first", "seconds"])

    return queries.mapInArrow(run, "query_id long, vector array<double>, first int, seconds array<int>")


def nearest_neighbours(
    df: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", recall: float = 0.95,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest other rows found for each query row.

    Nearest is the largest inner product, equal ones by smaller key. All rows
    are indexed. Vectors that are NULL or zero, hold a NULL or a value that is
    not finite, or have another length than most vectors take no part, nor do
    rows without a key. A repeated row is found as often as it occurs, but
    never by a query of the same key. ``recall`` is the share of the true
    neighbours that are to be found; at 1 the search still visits only as many
    pairs as its sample needed.
    """
    lengths = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    mine = df.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    mine = mine.where(F.col("vec_id").isNotNull() & usable(F.col("vector"), lengths["width"]))
    vectors, queries = mine.select("vec_id", "vector"), mine.where("asks").select("vec_id", "vector")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not len(sample):
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    matrix, half = as_matrix(sample["vector"]), lengths["width"] // 2
    count = min(256, int(2 * lengths["count"] ** 0.25) + 1)
    books = Codebooks(centroids(matrix[:, :half], count), centroids(matrix[:, half:], count))
    placed = add_cells(vectors, books)
    sizes = placed.groupBy("first", "second").count().toArrow()  # at most one row for each pair of centroids
    books.counts = np.zeros((len(books.first), len(books.second)), np.int64)
    books.counts[sizes["first"].to_numpy(), sizes["second"].to_numpy()] = sizes["count"].to_numpy()

    visits = walk(queries, books, pairs_needed(placed, queries, books, k, recall), k)
    # entries of one first centroid, and queries, are split into parts of bounded size; every two parts meet once
    query_parts = -(-queries.count() // BLOCK) or 1
    entry_parts = F.element_at(F.array(*[F.lit(int(n // BLOCK + 1)) for n in books.counts.sum(1)]), F.col("first") + 1)

    def every(parts: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))

    visits = visits.withColumn("asked", F.pmod(F.xxhash64("query_id"), F.lit(query_parts))).withColumn("part", every(entry_parts))
    entries = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), entry_parts)).withColumn("asked", every(F.lit(query_parts)))

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(asking) and len(held):
            rows, ids, cells = as_matrix(held["vector"]), held["vec_id"].to_numpy(), held["second"].to_numpy()
            kept = without_late_copies(rows, ids, k)
            rows, ids, cells = rows[kept], ids[kept], cells[kept]
            questions, question_ids = as_matrix(asking["vector"]), asking["query_id"].to_numpy()
            seconds = asking["seconds"].combine_chunks()
            visitor = np.repeat(np.arange(len(asking)), np.diff(seconds.offsets.to_numpy()))
            visited = seconds.flatten().to_numpy()
            for cell in np.unique(cells):
                who, inside = visitor[visited == cell], np.flatnonzero(cells == cell)
                query, entry, scores = best_entries(questions[who], question_ids[who], rows[inside], ids[inside], k)
                found.append((question_ids[who[query]], ids[inside[entry]], scores))
        columns = [np.concatenate(part) for part in zip(*found)]
        kept = cut(*columns, k)
        return pa.table({n: c[kept] for n, c in zip(("query_id", "vec_id", "score"), columns)})

    block = ["first", "part", "asked"]
    found = visits.groupBy(*block).cogroup(entries.groupBy(*block)).applyInArrow(compare, FOUND)
    return highest(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


ship_by_value(__name__)
