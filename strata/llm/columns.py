"""Adding columns that Python works out from a text column, a bounded piece of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from strata.functions.shipping import forget_unused, ship_by_value

#: Bytes of text that are worked on at once; one longer text is a piece of its own.
PIECE_BYTES = 1 << 21


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about ``limit`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64) + 64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(piece: pa.RecordBatch, text: str) -> list[str]:
    """The texts of a piece as strings, NULL as empty."""
    return [value or "" for value in piece.column(piece.schema.get_field_index(text)).to_pylist()]


def add_columns(
    df: DataFrame, text: str, fields: list[StructField],
    start: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]], limit: int = PIECE_BYTES,
) -> DataFrame:
    """``df`` with ``fields`` added, replacing columns that already have these names.

    ``start`` runs once in each task, for instance to load a model, and returns
    the function that makes the new columns of one piece.
    """
    kept = df.drop(*[f.name for f in fields if f.name.lower() != text.lower()])
    names = [*kept.columns, *[f.name for f in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        forget_unused()
        for piece in pieces(batches, text, limit):
            yield pa.RecordBatch.from_arrays([*piece.columns, *make(piece)], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields]))


def lists(values: np.ndarray, lengths: list[int]) -> pa.ListArray:
    """Consecutive runs of ``values`` as one list for each length."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


ship_by_value(__name__)
