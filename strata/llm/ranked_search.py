"""Ranked lexical search: the documents that match the words of an item best.

Every task keeps the best documents of each item while it reads its texts in
pieces. In a piece, bitmaps of the item's terms group the documents by the terms
that they hold. A group's highest possible score follows from its mask alone:
the sum of the most that each of its terms adds to any document of the piece.
Groups are scored from the highest such bound down, until no later group can
reach the documents already found.

Scores are whole numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.shipping import broadcast_by_value, ship_by_value
from strata.llm.columns import pieces
from strata.llm.decontamination import word_table
from strata.llm.words import Words
from strata.sources.parquet import read_table

#: Bytes of text that are searched together.
PIECE_BYTES = 1 << 22
#: Characters of items searched in one pass; more items take more passes over the documents.
PASS_CHARS = 16_000_000

#: The same ranking as one DuckDB statement over ``documents`` and ``benchmark``.
BENCHMARK_RANKING_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY ALL
), totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths
), weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term
), wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
  FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


class Items:
    """The distinct terms of each item: ``terms[bounds[i]:bounds[i + 1]]`` are places in the sorted ``vocabulary``."""

    def __init__(self, items: list[tuple[int, str]]):
        words = Words(pa.array([text for _, text in items], pa.string()), word_table())
        self.ids, owner = np.unique(np.array([item for item, _ in items], np.int64), return_inverse=True)
        self.vocabulary, term = np.unique(words.hash, return_inverse=True)
        pairs = np.unique(owner.reshape(-1)[words.text] * max(1, len(self.vocabulary)) + term)
        self.terms = pairs % max(1, len(self.vocabulary))
        self.bounds = np.searchsorted(pairs // max(1, len(self.vocabulary)), np.arange(len(self.ids) + 1))


def occurrences(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words of each text; and text, term and number of every known term in a text, by term."""
    words = Words(texts, word_table())
    if not len(vocabulary) or not len(words.hash):
        return words.counts(), *np.zeros((3, 0), np.int64)
    term = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    known = vocabulary[term] == words.hash
    pairs, times = np.unique(term[known] * len(texts) + words.text[known], return_counts=True)
    return words.counts(), pairs % len(texts), pairs // len(texts), times


def term_statistics(docs: DataFrame, vocabulary: np.ndarray, text: str) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms they have, and how many documents hold each known one."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value) + 2, np.int64)
        for piece in pieces(batches, text, PIECE_BYTES):
            counts, _, term, _ = occurrences(piece.column(0), known.value)
            total[:-2] += np.bincount(term, minlength=len(total) - 2)
            total[-2:] += (counts > 0).sum(), counts.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    found = docs.select(text).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(vocabulary) + 2, np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return int(out[-2]), int(out[-1]), out[:-2]


class BestDocuments:
    """The ``k`` best documents of each item among all texts that were added."""

    def __init__(self, items: Items, weights: np.ndarray, docs: int, terms: int, k: int):
        self.items, self.weights, self.docs, self.terms, self.k = items, weights, docs, terms, k
        self.ids = [np.zeros(0, np.int64)] * len(items.ids)
        self.scores = [np.zeros(0, np.int64)] * len(items.ids)
        self.least = np.ones(len(items.ids), np.int64)  # scores below this change nothing

    def add(self, texts: pa.Array, ids: np.ndarray) -> None:
        counts, text, term, times = occurrences(texts, self.items.vocabulary)
        length = 50 + (50 * counts * self.docs) // max(1, self.terms)
        gain = self.weights[term] * ((1_000_000_000 * times) // (1000 * times + 20 * length[text]))
        most, starts = np.zeros(len(self.weights), np.int64), np.searchsorted(term, np.arange(len(self.weights) + 1))
        np.maximum.at(most, term, gain)
        sums = np.concatenate([[0], np.cumsum(most[self.items.terms])])[self.items.bounds]
        for item in np.flatnonzero(np.diff(sums) >= self.least):
            wanted = self.items.terms[self.items.bounds[item]:self.items.bounds[item + 1]]
            sizes = starts[wanted + 1] - starts[wanted]
            at = np.repeat(starts[wanted] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            self.score(item, text[at], np.repeat(np.arange(len(wanted)), sizes), gain[at], most[wanted], ids)

    def score(self, item: int, text: np.ndarray, slot: np.ndarray, gain: np.ndarray, most: np.ndarray, ids: np.ndarray) -> None:
        """Add the documents of one piece for one item; ``slot`` is the place of a term in the item."""
        held = np.zeros((-(-len(most) // 64) * 64, len(ids)), bool)
        held[slot, text] = True
        masks = np.ascontiguousarray(np.packbits(held, axis=0).T).view(np.uint64)
        order = np.lexsort(masks.T)
        new = np.concatenate([[True], (masks[order][1:] != masks[order][:-1]).any(1)])
        group = np.empty(len(ids), np.int64)
        group[order] = np.cumsum(new) - 1
        bound = most @ held[:len(most), order[new]]  # of each distinct mask
        ranked, done, size = np.argsort(-bound, kind="stable"), 0, self.k
        while done < len(ranked) and bound[ranked[done]] >= self.least[item]:
            chosen = np.zeros(len(bound), bool)
            chosen[ranked[done:done + size]] = True
            inside = chosen[group[text]]
            # whole numbers far below 2**53, so these sums are exact
            total = np.bincount(text[inside], gain[inside], minlength=len(ids)).astype(np.int64)
            found = np.flatnonzero(total >= self.least[item])
            self.keep(item, ids[found], total[found])
            done, size = done + size, 2 * size

    def keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[item], ids]), np.concatenate([self.scores[item], scores])
        best = np.lexsort((ids, -scores))[:self.k]
        self.ids[item], self.scores[item] = ids[best], scores[best]
        if len(best) == self.k:
            self.least[item] = max(1, scores[best[-1]])


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents of each item.

    ``items`` has ``item_id`` and ``text``. Terms are runs of digits, letters
    and characters beyond ASCII, with A-Z lowered. Rare terms weigh more, and
    a term's repeats add less and less, the longer the document, the less.
    Equal scores go by smaller key. A NULL text has no terms, and documents
    without a term of the item are not listed. Documents without a key count in
    the statistics only; repeated rows are listed each. Texts under one
    ``item_id`` are one item; texts without an id are left out.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    passes = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS + 1
    docs, found = docs.select(F.col(text).alias("text"), F.col(key).cast("long").alias("doc_id")), None
    for number in range(passes):
        wanted = Items([tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()])
        n_docs, n_terms, holding = term_statistics(docs, wanted.vocabulary, "text")
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        unread = broadcast_by_value(docs.sparkSession, BestDocuments(wanted, weights, n_docs, n_terms, k))

        def run(batches: Iterator[pa.RecordBatch], unread: Callable[[], BestDocuments] = unread) -> Iterator[pa.RecordBatch]:
            best = unread()
            for piece in pieces(batches, "text", PIECE_BYTES):
                best.add(piece.column(0), piece.column(1).to_numpy())
            columns = [np.repeat(best.items.ids, [len(i) for i in best.ids]), *(np.concatenate([np.zeros(0, np.int64), *part]) for part in (best.ids, best.scores))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

        part = docs.where("doc_id is not null").mapInArrow(run, "item_id long, doc_id long, score long")
        found = part if found is None else found.union(part)

    def best(*groups: str) -> Window:
        return Window.partitionBy(*groups).orderBy(F.desc("score"), "doc_id")

    # first in 64 parts of each item, so that no task gets what all tasks found for one item
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    parts = parts.withColumn("rank", F.row_number().over(best("item_id", "part"))).where(F.col("rank") <= k)
    return parts.withColumn("rank", F.row_number().over(best("item_id"))).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


ship_by_value(__name__)
