"""Encoding and decoding with a byte-level BPE tokenizer by forced boundaries.

Two neighbouring bytes that occur side by side in no vocabulary token can never
end up in one token. Every such pair is a certain cut: the fragments between
cuts are encoded independently, remembered, and concatenated. White space is in
no token, so a text first falls apart into its words; words fall apart further
at pairs that the vocabulary lacks.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from strata.functions.shipping import kept_by_worker, ship_by_value
from strata.llm.columns import add_columns, lists, texts_of
from strata.sources.parquet import read_table

#: Words, and fragments, remembered before the older ones are forgotten.
REMEMBERED = 150_000


def packed(ids: list[int]) -> bytes:
    """Ids in four bytes each, which take a fraction of a list's memory."""
    return array("i", ids).tobytes()


class FragmentEncoder:
    """Encodes as the tokenizer file's own library does, fragment by fragment."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, models

        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.library = Tokenizer.from_file(tokenizer_file)
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ending = self.library.model
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.joined = set()
        for token in model["vocab"]:
            body = token.removesuffix(self.suffix)
            self.joined.update(zip(body, body[1:]))
        if any(c.isspace() for pair in self.joined for c in pair):
            raise ValueError(f"{tokenizer_file} has tokens with white space inside")
        self.special = {t["content"]: packed([t["id"]]) for t in described["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters, self.written = self.plain_letters()
        self.fragments: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}  # inside a word, at its end
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def rewritten(self, text: str) -> list[str]:
        """The words of a text as the vocabulary writes them."""
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))]

    def plain_letters(self) -> tuple[re.Pattern[str], dict[int, str]]:
        """A pattern for words that are rewritten letter by letter and stay whole, and how each letter is written.

        This holds for Latin letters whose lower case is one letter. It is tried out on
        all of them together; where it fails, no word matches.
        """
        letters = [c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1 and len(self.rewritten(c)) == 1]
        written = {ord(c): self.rewritten(c)[0] for c in letters}
        whole = "".join(letters)
        if self.rewritten(whole + whole[::-1]) != ["".join(written[ord(c)] for c in whole + whole[::-1])]:
            letters = []
        return re.compile(f"[{''.join(letters)}]+" if letters else r"(?!)"), written

    def fragment(self, text: str, ends: bool) -> bytes:
        known = self.fragments[ends]
        ids = known.get(text)
        if ids is None:
            if len(known) >= REMEMBERED // 2:
                known.clear()
            ids = known[text] = packed([t.id for t in (self.ending if ends else self.inner).tokenize(text)])
        return ids

    def word(self, text: str) -> bytes:
        """The packed ids of a stretch without spaces, which may still hold special strings and several words."""
        ids: list[bytes] = []
        if self.letters.fullmatch(text):
            self.pieces(text.translate(self.written), ids)
            return b"".join(ids)
        for part in self.at_special.split(text) if self.at_special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word in self.rewritten(part):
                    self.pieces(word, ids)
        return b"".join(ids)

    def pieces(self, word: str, ids: list[bytes]) -> None:
        """Add the packed ids of one rewritten word, cut at the pairs that no token holds."""
        start = 0
        if not self.joined.issuperset(zip(word, word[1:])):
            for cut in range(1, len(word)):
                if (word[cut - 1], word[cut]) not in self.joined:
                    ids.append(self.fragment(word[start:cut], False))
                    start = cut
        ids.append(self.fragment(word[start:], True))

    def encode(self, text: str) -> np.ndarray:
        known, older, found = self.words, self.older, []
        for word in text.replace("\n", " ").split(" "):
            if word:
                ids = known.get(word)
                if ids is None:
                    ids = older.get(word)
                    if ids is None:
                        ids = self.word(word)
                    if len(word) <= 64:
                        if len(known) >= REMEMBERED:  # words not used since the last time go
                            self.older = older = known
                            self.words = known = {}
                        known[word] = ids
                found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)


def encode(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the ids of each whole text without special tokens around it.

    Strings of special tokens inside a text get their special ids. NULL and
    empty texts have no ids. An existing column of this name is replaced.
    """

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        encoder = kept_by_worker(f"encoder of {tokenizer_file}", lambda: FragmentEncoder(tokenizer_file))

        def make(piece: pa.RecordBatch) -> list[pa.Array]:
            ids = [encoder.encode(t) for t in texts_of(piece, text)]
            return [lists(np.concatenate(ids), [len(i) for i in ids])]

        return make

    return add_columns(df, text, [StructField("token_ids", ArrayType(IntegerType()))], start)


def add_round_trip(df: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` as :func:`encode` does, and ``decoded``, the text read back from them."""

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        encoder = kept_by_worker(f"encoder of {tokenizer_file}", lambda: FragmentEncoder(tokenizer_file))

        def make(piece: pa.RecordBatch) -> list[pa.Array]:
            ids = [encoder.encode(t) for t in texts_of(piece, text)]
            decoded = [encoder.library.decode(i.tolist(), skip_special_tokens=False) for i in ids]
            return [lists(np.concatenate(ids), [len(i) for i in ids]), pa.array(decoded, pa.string())]

        return make

    fields = [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return add_columns(df, text, fields, start)


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_codec(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids, joined by spaces, and of the decoded text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return add_round_trip(docs, tokenizer_file or default_tokenizer()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


ship_by_value(__name__)
