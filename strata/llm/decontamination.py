"""Finding test phrases in training text with an FM-index of each shard of documents.

A shard is a run of documents of bounded size. Its words that occur in the
test phrases at all are numbered; stretches too short to hold a phrase are
left out, and the rest is sorted by suffix and kept as a Burrows-Wheeler
transform in a wavelet matrix. Backward search then narrows the range of rows
of all phrases together, word by word, and sampled suffix positions tell where
in the documents the matching rows lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from strata.functions.shipping import broadcast_by_value, ship_by_value
from strata.llm.columns import add_columns, lists
from strata.llm.words import Words, lower_case
from strata.sources.parquet import read_table

#: Words in a window of a test item; a shorter item is one window.
WINDOW = 10
#: Bytes of documents indexed together.
SHARD_BYTES = 1 << 22
#: Characters of test items searched in one pass; more items take more passes.
PASS_CHARS = 16_000_000
#: Every so many text positions, a suffix position is kept.
SAMPLED = 8


def word_table() -> np.ndarray:
    """Bytes outside words read as spaces: words are of 0-9, a-z (A-Z is lowered) and all beyond ASCII."""
    table = lower_case()
    code = np.arange(128)
    table[:128][~(((code >= 48) & (code <= 57)) | ((code >= 65) & (code <= 90)) | ((code >= 97) & (code <= 122)))] = 32
    return table


class FMIndex:
    """Searches runs of positive symbols in a sequence of symbols from 0 to ``top``."""

    def __init__(self, sequence: np.ndarray, top: int):
        symbols = np.append(sequence.astype(np.int64) + 1, 0)  # 0 now ends the sequence and nothing else
        order = self.sort_suffixes(symbols)
        self.size = len(symbols)
        self.first = np.searchsorted(symbols[order], np.arange(top + 3))  # where each symbol's rows begin
        kept = order % SAMPLED == 0
        self.kept, self.kept_before, self.places = kept, np.cumsum(kept) - kept, order[kept]
        level = symbols[order - 1]
        self.zeros: list[np.ndarray] = []
        self.shifts = list(range(int(top + 1).bit_length() - 1, -1, -1))
        for shift in self.shifts:
            ones = (level >> shift & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones)]))
            level = np.concatenate([level[~ones], level[ones]])

    @staticmethod
    def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
        """Suffix order by doubling the length that is compared until no two are equal."""
        rank, size, width = symbols, len(symbols), 1
        while True:
            ahead = np.zeros(size, np.int64)
            ahead[:-width] = rank[width:] + 1
            pair = rank * (max(size, int(rank.max()) + 1) + 2) + ahead
            order = np.argsort(pair, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
            width *= 2
            if rank[order[-1]] == size - 1 or width >= size:
                return order

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row, plus where its rows begin."""
        start = np.zeros(len(rows), np.int64)
        for zeros, shift in zip(self.zeros, self.shifts):
            one = (symbols >> shift & 1).astype(bool)
            low, low_start = zeros[rows], zeros[start]
            rows = np.where(one, zeros[-1] + rows - low, low)
            start = np.where(one, zeros[-1] + start - low_start, low_start)
        return self.first[symbols] + rows - start

    def symbol(self, rows: np.ndarray) -> np.ndarray:
        """The transform's symbol in each row."""
        found = np.zeros(len(rows), np.int64)
        for zeros, shift in zip(self.zeros, self.shifts):
            low = zeros[rows]
            one = zeros[rows + 1] == low
            found |= one.astype(np.int64) << shift
            rows = np.where(one, zeros[-1] + rows - low, low)
        return found

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases (one row each, filled up on the right): phrase and place."""
        live = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(phrases.shape[1]):
            going = live[lengths[live] > step]
            symbols = phrases[going, lengths[going] - 1 - step] + 1
            low[going], high[going] = self.rank(symbols, low[going]), self.rank(symbols, high[going])
            live = live[low[live] < high[live]]
        counts = (high - low)[live]
        phrase = np.repeat(live, counts)
        rows = np.repeat(low[live] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        place, steps, walking = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(walking):
            known = self.kept[rows]
            place[walking[known]] = self.places[self.kept_before[rows[known]]] + steps
            walking, rows = walking[~known], rows[~known]
            rows = self.rank(self.symbol(rows), rows)
            steps += 1
        return phrase, place


class Phrases:
    """The windows of test items as rows of word numbers."""

    def __init__(self, items: list[tuple[int, str]]):
        words = Words(pa.array([text for _, text in items], pa.string()), word_table())
        self.vocabulary = np.unique(words.hash)
        numbers = np.searchsorted(self.vocabulary, words.hash) + 1
        rows, lengths, owners = [], [], []
        for (item, _), start, stop in zip(items, words.bounds, words.bounds[1:]):
            for at in range(start, max(start, stop - WINDOW) + 1 if stop > start else start):
                window = numbers[at:min(at + WINDOW, stop)]
                rows.append(np.pad(window, (0, WINDOW - len(window))))
                lengths.append(len(window))
                owners.append(item)
        self.rows = np.array(rows, np.int64).reshape(-1, WINDOW)
        self.lengths, self.owners = np.array(lengths, np.int64), np.array(owners, np.int64)

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text; text and word index of the hit words; text and item of the occurrences, packed in rows."""
        words = Words(texts, word_table())
        none = np.zeros(0, np.int64)
        if not len(self.rows) or not len(words.hash):
            return words.counts(), none, none, np.zeros((0, 2), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hash
        # runs of known words inside one text, long enough for the shortest phrase
        breaks = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (words.text[1:] != words.text[:-1]), [True]]))
        begin, stop = breaks[:-1], breaks[1:]
        long = known[begin] & (stop - begin >= self.lengths.min())
        begin, stop = begin[long], stop[long]
        if not len(begin):
            return words.counts(), none, none, np.zeros((0, 2), np.int64)
        # each run is followed by a 0, which no phrase holds
        sizes = stop - begin + 1
        index = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        last = np.cumsum(sizes) - 1
        sequence = at[np.minimum(index, len(at) - 1)] + 1
        sequence[last] = 0
        phrase, place = FMIndex(sequence, len(self.vocabulary)).find(self.rows, self.lengths)
        first = index[place]
        marks = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(marks, first, 1)
        np.add.at(marks, first + self.lengths[phrase], -1)
        hit = np.flatnonzero(np.cumsum(marks)[:-1] > 0)
        found = np.unique(np.stack([words.text[first], self.owners[phrase]], 1), axis=0)
        return words.counts(), words.text[hit], hit - words.bounds[words.text[hit]], found


def phrase_passes(items: DataFrame) -> Iterator[Callable[[], Phrases]]:
    """The phrases of all items, in passes of bounded size; each is read inside tasks by calling it.

    ``items`` has ``item_id`` and ``text``. Items without an id or words are never found.
    """
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    passes = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS + 1
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number) if passes > 1 else items
        yield broadcast_by_value(items.sparkSession, Phrases([tuple(row) for row in chosen.collect()]))


def add_matches(df: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions of the words inside any phrase) and ``item_ids`` (sorted).

    A NULL text has no words. Existing columns of the three names are replaced.
    """
    fields = [
        StructField("n_words", LongType()), StructField("hit_words", ArrayType(IntegerType())),
        StructField("item_ids", ArrayType(LongType())),
    ]
    for number, unread in enumerate(phrase_passes(items)):

        def start(unread: Callable[[], Phrases] = unread) -> Callable[[pa.RecordBatch], list[pa.Array]]:
            phrases = unread()

            def make(piece: pa.RecordBatch) -> list[pa.Array]:
                n_words, hit_text, hit_word, found = phrases.search(piece.column(piece.schema.get_field_index(text)))
                return [
                    pa.array(n_words, pa.int64()),
                    lists(hit_word.astype(np.int32), np.bincount(hit_text, minlength=piece.num_rows)),
                    lists(found[:, 1], np.bincount(found[:, 0], minlength=piece.num_rows)),
                ]

            return make

        earlier = {f.name: f"__{f.name}_{number}" for f in fields[1:]} if number else {}
        df = add_columns(df.withColumnsRenamed(earlier), text, fields, start, SHARD_BYTES)
        for name, old in earlier.items():
            df = df.withColumn(name, F.array_sort(F.array_union(name, old))).drop(old)
    return df


def without_words(text: str, hit: np.ndarray) -> str:
    """The text without the words at these positions; neighbouring ones go as one span with what is between them."""
    data, words = text.encode(), Words(pa.array([text]), word_table())
    breaks = np.flatnonzero(np.diff(hit) != 1)
    kept, done = [], 0
    for first, last in zip(np.concatenate([hit[:1], hit[breaks + 1]]), np.concatenate([hit[breaks], hit[-1:]])):
        kept.append(data[done:words.start[first]])
        done = words.end[last]
    return b"".join([*kept, data[done:]]).decode()


def remove_matches(df: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Cut all words inside any phrase out of the texts. All rows stay, in their old columns; a NULL text stays NULL.

    Phrases are looked for in the original texts, however many passes that takes, and cut out once.
    """
    columns = {name: f"__column_{at}" for at, name in enumerate(df.columns)}  # so that no name clashes
    found = add_matches(df.withColumnsRenamed(columns), items, columns[text])

    def make(piece: pa.RecordBatch) -> list[pa.Array]:
        texts = piece.column(piece.schema.get_field_index(columns[text]))
        hits = piece.column(piece.schema.get_field_index("hit_words"))
        cut = texts.to_pylist()
        for at in np.flatnonzero(pc.list_value_length(hits).to_numpy(zero_copy_only=False)):
            cut[at] = without_words(cut[at], hits[int(at)].values.to_numpy())
        return [pa.array(cut, pa.string())]

    kept = add_columns(found.select(*columns.values(), "hit_words"), columns[text], [StructField("__clean", StringType())], lambda: make, SHARD_BYTES)
    return kept.select(*[F.col("__clean" if name == text else at).alias(name) for name, at in columns.items()])


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie inside passages of the benchmark, and of which items."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = add_matches(docs, read_table(spark, source_dir, "benchmark"))
    names = F.array_sort(F.col("item_ids").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


ship_by_value(__name__)
