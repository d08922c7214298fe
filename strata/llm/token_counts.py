"""Exact token counts of every prefix of a text, for BPE models in SentencePiece format.

The last token of a prefix's encoding leaves the encoding of a shorter prefix.
So one pass finds, for each prefix, the one piece that may follow the encoding
of what stands before it, and its count is that prefix's count plus one. How
many tokens a truncated text has, and how much text fits a budget, are then
look-ups in one array; nothing is encoded again.

Supported are models that do not rewrite text: spaces become word marks, one
mark is put first, and no piece holds a word mark after another character.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField

from strata.functions.shipping import kept_by_worker, ship_by_value
from strata.llm.columns import add_columns, lists, texts_of
from strata.sources.parquet import read_table

MARK = "▁"
#: Stretches between which no piece reaches: marks with the word after them, and line ends.
STRETCH = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
#: Stretches, and pairs of pieces, remembered before the older ones are forgotten.
REMEMBERED = 250_000


class PrefixCounter:
    """Counts the tokens of every prefix, remembering stretches it has seen."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.score = {
            model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        if model.encode("a  Å", out_type=str)[0][0] != MARK or any(MARK in p.lstrip(MARK) or "\n" in p for p in self.score):
            raise ValueError(f"{model_file} does not mark words in the supported way")
        ends: dict[str, set[int]] = {}
        for piece in self.score:
            ends.setdefault(piece[-3:], {1, 2}).add(len(piece))
        #: The lengths that pieces with these last three characters have, longest first.
        self.lengths = {end: sorted(sizes, reverse=True) for end, sizes in ends.items()}
        self.stretches: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.follows: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best pair until none is left."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self.score.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in pairs if s is not None), default=None)
            if best is None:
                break
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        known = self.follows.get((before, piece))
        if known is None:
            if len(self.follows) >= 2 * REMEMBERED:
                self.follows.clear()
            known = self.follows[before, piece] = self.merge(before + piece) == ([before, piece] if before else [piece])
        return known

    def steps(self, stretch: str) -> bytes:
        """By how much each character of a stretch changes the count, as signed bytes."""
        last, counts, steps = [""], [0], bytearray()
        score, follows, lengths = self.score, self.follows, self.lengths
        for end in range(1, len(stretch) + 1):
            for length in lengths.get(stretch[max(0, end - 3):end], (2, 1)):
                start = end - length
                if start < 0:
                    continue
                piece = stretch[start:end]
                if piece in score:
                    before = last[start]
                    fits = follows.get((before, piece))
                    if self.may_follow(before, piece) if fits is None else fits:
                        last.append(piece)
                        counts.append(counts[start] + 1)
                        break
            else:  # a character without a piece is given as its bytes
                last.append("")
                counts.append(counts[-1] + len(stretch[end - 1].encode()))
            steps.append((counts[-1] - counts[-2]) & 255)
        return bytes(steps)

    def counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, 2, ... characters of ``text``."""
        if not text:
            return np.zeros(1, np.int32)
        known, older, found = self.stretches, self.older, []
        for stretch in STRETCH.findall(MARK + text.replace(" ", MARK)):
            steps = known.get(stretch)
            if steps is None:
                steps = older.get(stretch)
                if steps is None:
                    steps = self.steps(stretch)
                if len(stretch) <= 64:
                    if len(known) >= REMEMBERED:  # stretches not used since the last time go
                        self.older = older = known
                        self.stretches = known = {}
                    known[stretch] = steps
            found.append(steps)
        counts = np.cumsum(np.frombuffer(b"".join(found), np.int8), dtype=np.int32)
        counts[0] = 0  # the mark put first alone stands for the empty text
        return counts


def add_prefix_tokens(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``prefix_tokens``: at index n, the exact token count of the first n code points.

    NULL counts as empty, whose array is ``[0]``. An existing column of this
    name is replaced.
    """

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        counter = kept_by_worker(f"counter of {model_file}", lambda: PrefixCounter(model_file))

        def make(piece: pa.RecordBatch) -> list[pa.Array]:
            counts = [counter.counts(t) for t in texts_of(piece, text)]
            return [lists(np.concatenate(counts), [len(c) for c in counts])]

        return make

    return add_columns(df, text, [StructField("prefix_tokens", ArrayType(IntegerType()))], start)


def token_count(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def fitting_chars(prefix_tokens: Column, budget: int) -> Column:
    """The length of the longest prefix with at most ``budget`` tokens."""
    return F.array_max(F.transform(prefix_tokens, lambda n, at: F.when(n <= budget, at)))


def document_token_counts(
    spark: SparkSession, source_dir: str, model_file: str | None = None, limit: int = 4096
) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names. NULL texts count as empty.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    n_tokens = token_count(F.col("prefix_tokens"))
    return add_prefix_tokens(docs, model_file).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"),
    )


ship_by_value(__name__)
