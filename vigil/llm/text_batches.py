"""Whole texts inside Spark's Arrow batches, taken a few at a time so memory stays bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose ``column`` holds about ``SLICE_BYTES`` each, one row at least."""
    begin = size = 0
    for row, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
        if size and size + (length or 0) > SLICE_BYTES:
            yield batch.slice(begin, row - begin)
            begin, size = row, 0
        size += length or 0
    if begin < batch.num_rows:
        yield batch.slice(begin)


def map_texts(
    docs: DataFrame,
    begin: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Call ``begin`` once in each task and the function it returns for each slice of texts.

    A slice has the columns ``id`` and ``text``; texts come as UTF-8 bytes, null for null.
    Only these two columns are read, so other columns of any name do no harm.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = begin()
        for batch in batches:
            for part in slices(batch, "text"):
                yield work(part)

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(run, schema)


def record(schema: str, *columns) -> pa.RecordBatch:
    """A batch of ``columns`` under the names of a ``name type, ...`` schema text."""
    names = [field.split()[0] for field in schema.split(",")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)
