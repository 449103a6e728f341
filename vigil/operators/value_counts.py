"""Cases and deaths per value of many features, counted without a row for each feature of each row.

Spark brings the rows of a case together and in order. Each task then counts whole columns at a time and passes on
only the values of a batch with their counts, which Spark adds up. Nothing grows with the number of cases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_AT_ONCE = 100_000
_COUNTS = "feature string, value string, cases long, deaths long"
_STARTS, _DIED, _FLAGS = "_starts", "_died", "_flags"


def gathered(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, of about ``rows`` rows each."""
    kept = []
    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) >= rows:
            yield pa.concat_batches(kept)
            kept = []
    if kept:
        yield pa.concat_batches(kept)


class NewValues:
    """Counts the cases that have each value, over batches in which the rows of a case follow one another.

    Of the case that a batch breaks off in, the values counted so far are kept, so that the next batch leaves them out.
    """

    def __init__(self):
        self.seen = set()

    def count(self, case: np.ndarray, code: np.ndarray, values: list, last: int) -> np.ndarray:
        """Cases per code. ``case`` is 0 for rows of the case begun before this batch; ``last`` is the batch's last case."""
        pairs = np.unique(case * len(values) + code)
        owner, found = pairs // len(values), pairs % len(values)
        counts = np.bincount(found, minlength=len(values))
        for at in found[owner == 0]:
            counts[at] -= values[at] in self.seen
        if last > 0:
            self.seen = set()
        self.seen.update(values[at] for at in found[owner == last])
        return counts


def count_values(rows: DataFrame, id_col: str, values: dict, died: Column, flags: Column | None = None, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """``(feature, value, cases, deaths)`` of ``rows``; ``values`` maps each feature to its text Column, null is a value.

    ``cases`` counts the distinct ids that have the value. ``deaths`` counts those of them that have it in a row where
    ``died`` is 1, or with ``flags`` adds up that number over all rows with the value.
    """
    names, add_flags = list(values), flags is not None
    needed = [
        F.coalesce(died == 1, F.lit(False)).alias(_DIED), F.coalesce(flags if add_flags else F.lit(0), F.lit(0)).cast("long").alias(_FLAGS),
        *[column.alias(f"_{i}") for i, column in enumerate(values.values())],
    ]
    narrow = rows.select(F.col(id_col).alias("_id"), *needed)
    if len(names) == 1:
        # One feature multiplies no rows, and grouping collapses repeated rows before they move.
        lost = F.sum(_FLAGS) if add_flags else F.max(F.col(_DIED).cast("long"))
        per_case = narrow.groupBy(F.col("_0").alias("value"), "_id").agg(lost.alias("_lost"))
        counts = per_case.groupBy("value").agg(F.count(F.lit(1)).alias("cases"), F.sum("_lost").alias("deaths"))
        return counts.select(F.lit(names[0]).alias("feature"), "value", "cases", "deaths")
    order = Window.partitionBy("_id").orderBy("_id")
    placed = narrow.withColumn(_STARTS, F.row_number().over(order) == 1).drop("_id")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cases, deaths = [NewValues() for _ in names], [NewValues() for _ in names]
        for batch in gathered(batches, rows_at_once):
            case = np.cumsum(batch[_STARTS].to_numpy(zero_copy_only=False))
            dead, added = batch[_DIED].to_numpy(zero_copy_only=False), batch[_FLAGS].to_numpy()
            flagged = np.flatnonzero(added)
            for i, name in enumerate(names):
                column = batch[f"_{i}"].dictionary_encode(null_encoding="encode")
                code, texts = column.indices.to_numpy().astype(np.int64), column.dictionary.to_pylist()
                if not texts:
                    continue
                found = cases[i].count(case, code, texts, case[-1])
                if add_flags:
                    lost = np.zeros(len(texts), np.int64)
                    np.add.at(lost, code[flagged], added[flagged])
                else:
                    lost = deaths[i].count(case[dead], code[dead], texts, case[-1])
                counts = [pa.array([name] * len(texts), pa.string()), column.dictionary.cast(pa.string()), pa.array(found, pa.int64()), pa.array(lost, pa.int64())]
                yield pa.RecordBatch.from_arrays(counts, ["feature", "value", "cases", "deaths"])

    counts = placed.mapInArrow(counted, _COUNTS)
    return counts.groupBy("feature", "value").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
