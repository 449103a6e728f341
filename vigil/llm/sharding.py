"""Contiguous shards of nearly equal byte size.

Rows are put in order by range partitioning and stored, so that a row's partition and place are fixed.
The totals of the partitions (one small row each) give the bytes and rows before each partition; with the
running sums inside a partition, every row knows how many bytes lie before it in the whole table. The
byte axis is cut at equal targets, and a row belongs to the part that its middle byte falls in. A shard's
end is therefore at most half a row's size off its target, however many rows share a source.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.sources.store import run_folder, stored

SHARDS = 16
_PLACE = T.StructType([T.StructField(n, T.LongType()) for n in ("_part", "_bytes_before", "_rows_before")])


def assign_shards(rows: DataFrame, order_by: list[str], size_col: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with the columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``size_col`` holds each row's bytes as a whole number; null or negative counts as 0. Equal rows may
    take each other's place. Existing columns named ``shard`` or ``slot`` are replaced. An empty table
    gives an empty result. With fewer rows than shards some shards stay empty.
    """
    names = rows.drop("shard", "slot").columns
    short = {name: f"column{k}" for k, name in enumerate(names)}  # No column name of the caller can clash with those added below.
    rows = rows.select(*(F.col(f"`{name}`").alias(column) for name, column in short.items()))
    order_by, size_col = [short[name] for name in order_by], short[size_col]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, count = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = np.maximum(np.asarray(pc.fill_null(batch[size_col], 0), np.int64), 0)
            ends = seen + np.cumsum(sizes)
            added = (np.full(len(sizes), part), ends - sizes, count + np.arange(len(sizes)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(a, pa.int64()) for a in added)], [*batch.schema.names, *_PLACE.names])
            seen, count = int(ends[-1]) if len(ends) else seen, count + len(sizes)

    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    schema = T.StructType([*rows.schema.fields, *_PLACE.fields])
    placed = stored(ordered.mapInArrow(places, schema), run_folder(rows.sparkSession, "shards"))

    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long")
    totals = placed.groupBy("_part").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("_part").collect()
    before = [(t._part, b, r) for t, b, r in zip(totals, accumulate((t.bytes for t in totals), initial=0), accumulate((t["rows"] for t in totals), initial=0), strict=False)]
    offsets = rows.sparkSession.createDataFrame(before, "_part long, _part_bytes long, _part_rows long")
    all_bytes = max(1, sum(t.bytes for t in totals))
    middle = 2 * (F.col("_bytes_before") + F.col("_part_bytes")) + size
    cut = F.least(F.lit(shards - 1), F.floor(middle.cast("decimal(20,0)") * shards / F.lit(2 * all_bytes).cast("decimal(20,0)"))).cast("int")
    numbered = placed.join(offsets, on="_part").withColumn("shard", cut).withColumn("_row", F.col("_rows_before") + F.col("_part_rows"))
    firsts = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))
    return numbered.join(firsts, on="shard").select(*(F.col(column).alias(name) for name, column in short.items()), "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard's rows in slot order to its own sub-folder ``shard=N``."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
