"""Small helpers for functions that map Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

from listinglake.llm.word_arrays import length_slices


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column as Python strings, with null as the empty string."""
    return [t or "" for t in batch.column(column).to_pylist()]


def text_parts(batch: pa.RecordBatch, column: str, max_chars: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts hold at most ``max_chars`` characters, or one row.

    Only the part in use then has to exist as Python strings.
    """
    lengths = pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_pylist()
    for first, last in length_slices(lengths, max_chars):
        yield batch.slice(first, last - first)


def append_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with one more column at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])
