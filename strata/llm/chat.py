"""Rendering conversations as training text that can be read back exactly.

A turn is written as ``### role: text</turn>`` and a line end. Inside roles and
texts, a backslash before ``\\``, ``#``, ``<`` or ``:`` makes that character plain.
Each turn is parsed again right after it is written; as long as the parser does
not give back what went in, more of the content is escaped: first nothing, then
the control strings, then backslashes as well.

A conversation's formatted text is its turns' texts in order, so turns are
rendered independently and no conversation has to fit into one task's memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from strata.functions.shipping import ship_by_value
from strata.llm.columns import add_columns, texts_of

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>"
CONTROL = re.compile("(?=### |: |</turn>)")
TOKEN = re.compile(r"\\([\\#<:])|### |</turn>|: ")
#: Turns with this role are what a model learns to say.
LEARNED = "assistant"


def read_until(text: str, at: int, stop: str) -> tuple[str, int]:
    """The plain content from ``at`` up to the first control string, which must be ``stop``, and where that ends.

    ``: `` is a control string only where a role is read.
    """
    out = []
    for token in TOKEN.finditer(text, at):
        if token[1]:
            out += [text[at:token.start()], token[1]]
            at = token.end()
        elif token[0] == stop:
            return "".join([*out, text[at:token.start()]]), token.end()
        elif token[0] != AFTER_ROLE:
            break
    raise ValueError(f"expected {stop!r} after position {at}")


def parse(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation or a part of whole turns."""
    turns, at = [], 0
    while at < len(text):
        if not text.startswith(OPEN, at):
            raise ValueError(f"no turn begins at position {at}")
        role, at = read_until(text, at + len(OPEN), AFTER_ROLE)
        said, at = read_until(text, at, CLOSE)
        if text[at:at + 1] != "\n":
            raise ValueError(f"no line end after the turn at position {at}")
        turns.append((role, said))
        at += 1
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text begins and ends in it."""
    for escape in (
        lambda s: s,
        lambda s: CONTROL.sub(r"\\", s),
        lambda s: CONTROL.sub(r"\\", s.replace("\\", "\\\\")),
    ):
        before, content = f"{OPEN}{escape(role)}{AFTER_ROLE}", escape(text)
        out = f"{before}{content}{CLOSE}\n"
        try:
            if parse(out) == [(role, text)]:
                return out, len(before), len(before) + len(content)
        except ValueError:
            continue
    raise AssertionError("escaped content must read back")


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, and ``loss_start`` and ``loss_end``, the part of it that a model learns (NULL: none).

    ``turns`` has ``role`` and ``text``; NULL counts as empty in both. Existing
    columns of these names are replaced.
    """

    def make(piece: pa.RecordBatch) -> list[pa.Array]:
        roles = texts_of(piece, "role")
        found = [render(role, text) for role, text in zip(roles, texts_of(piece, "text"))]
        learned = [role == LEARNED for role in roles]
        return [
            pa.array([f[0] for f in found], pa.string()),
            *(pa.array([f[n] if yes else None for f, yes in zip(found, learned)], pa.int64()) for n in (1, 2)),
        ]

    fields = [StructField("formatted", StringType()), StructField("loss_start", LongType()), StructField("loss_end", LongType())]
    return add_columns(turns, "text", fields, lambda: make)


class Reader:
    """What one conversation's formatted turns hold, read one after another."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.learned, self.size = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        self.size += len(formatted)
        if start is not None:
            learned, _ = read_until(formatted[start:end] + CLOSE, 0, CLOSE)
            self.learned += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        return self.conversation, self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.size


def read_back(formatted: DataFrame) -> DataFrame:
    """One row for each conversation, from parsing its formatted turns in order.

    ``turns_sha256`` is over role, line end, text, line end of every turn;
    ``loss_sha256`` over all learned text. Turns with equal numbers come in the
    order of role and text, those without a number first. A conversation of any
    length streams through one task, as a digest needs its turns in order.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    columns = ["conv_id", "turn", "role", "text", "formatted", "loss_start", "loss_end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, arrow = None, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
        ])

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(arrow.names, row)) for row in rows], arrow)

        for part in batches:
            done = []
            for conversation, *turn in zip(*(part.column(at).to_pylist() for at in range(4))):
                if reader is None or reader.conversation != conversation:
                    done += [reader.row()] if reader else []
                    reader = Reader(conversation)
                reader.add(*turn)
            yield batch(done)
        if reader:
            yield batch([reader.row()])

    ordered = formatted.select(columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, schema)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all turns and read every conversation back from the result."""
    return read_back(format_turns(conversations.select("conv_id", "turn", "role", "text")))


ship_by_value(__name__)
