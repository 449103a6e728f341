"""Pack documents into token sequences of a fixed length by few-document length patterns.

Every document is encoded and closed with an end id. Only documents longer than a sequence are cut; the
first piece takes the remainder and the others fill a sequence each. Packing then works on the histogram
of piece lengths, which has as many entries as a sequence has tokens, however many documents there are:

1. Enumerate patterns of one to three lengths that fill a sequence exactly.
2. Fit a repeat count to every pattern by non-negative least squares against the histogram.
3. Round the counts down to what the histogram holds.
4. Pack what is left by best fit, longest first, again on counts of equal lengths.

The plan is a list of runs: pieces of one length with ranks from ``low`` up go to sequences from
``sequence`` up at one offset. Ranks come from a count inside each task plus the counts of earlier tasks,
so pieces of one very common length are numbered without meeting in one task.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text_batches import map_texts, record
from vigil.llm.token_encoder import shared_encoder
from vigil.sources.store import run_folder, stored

SEQUENCE_TOKENS = 2048
END_ID = 0
PARTNERS = 16
FIT_STEPS = 400


def length_patterns(histogram: np.ndarray, partners: int = PARTNERS) -> np.ndarray:
    """Patterns as rows of three lengths (0 for none) that add up to the full length.

    ``histogram[n]`` counts pieces of ``n`` tokens. Each present length is paired with its exact
    complement, and with ``partners`` lengths spread evenly over the pieces plus the exact rest.
    """
    full = len(histogram) - 1
    present = np.flatnonzero(histogram[:full])
    if not len(present):
        return np.zeros((0, 3), np.int64)
    ranks = np.cumsum(histogram[present])
    spread = np.unique(present[np.searchsorted(ranks, (np.arange(partners) + 0.5) / partners * ranks[-1])])
    a, b = (x.ravel() for x in np.meshgrid(present, np.append(spread, 0), indexing="ij"))
    found = np.stack([a, b, full - a - b], axis=1)
    found = found[found[:, 2] > 0]
    found = np.unique(np.sort(found[histogram[found[:, 2]] > 0], axis=1), axis=0)
    return found


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative repeats whose use of each length comes closest to the histogram in squares.

    Multiplicative steps keep the repeats positive and never make the fit worse.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    used = lambda repeats: np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(wanted)) * (np.arange(len(wanted)) > 0)
    target = wanted[patterns].sum(axis=1)
    repeats = np.full(len(patterns), wanted.sum() / (3 * max(1, len(patterns))))
    for _ in range(steps):
        repeats *= target / np.maximum(used(repeats)[patterns].sum(axis=1), 1e-12)
    return repeats


def packing_plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, low, high, sequence, offset)`` that place every piece of the histogram."""
    full = len(histogram) - 1
    left, runs, sequences = histogram.astype(np.int64).copy(), [], 0
    taken = np.zeros_like(left)

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, int(taken[length]), int(taken[length]) + count, sequence, offset))
        taken[length] += count
        left[length] -= count

    patterns = length_patterns(histogram)
    repeats = np.floor(fit_repeats(patterns, histogram) + 1e-9).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        lengths = [int(n) for n in patterns[k] if n]
        count = int(min(repeats[k], *(left[n] // lengths.count(n) for n in lengths)))
        if count > 0:
            for n, offset in zip(lengths, np.cumsum([0, *lengths]), strict=False):
                place(n, count, sequences, int(offset))
            sequences += count

    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []

    def open_room(room: int, sequence: int, count: int) -> None:
        if room and count:
            if not rooms[room]:
                bisect.insort(sizes, room)
            rooms[room].append((sequence, count))

    for n in range(full, 0, -1):
        while left[n]:
            at = bisect.bisect_left(sizes, n)
            if at < len(sizes):
                room = sizes[at]
                sequence, count = rooms[room].pop()
                if not rooms[room]:
                    sizes.pop(at)
            else:
                room, sequence, count = full, sequences, -(-int(left[n]) // (full // n))
                sequences += count
            used = min(count, int(left[n]))
            place(n, used, sequence, full - room)
            open_room(room - n, sequence, used)
            open_room(room, sequence + used, count - used)
    return runs


def encoded_pieces(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int, end_id: int, with_ids: bool, id_col: str, text_col: str
) -> DataFrame:
    """One row per piece, with its number among the task's pieces of the same length."""
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids binary, _task int, _nth long"

    def begin():
        encoder, task, seen = shared_encoder(tokenizer_file), TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([end_id], "<u4").tobytes()

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for row, ids in enumerate(encoder.encode(part["text"].to_pylist())):
                ids += end
                total, start = len(ids) // 4, 0
                stop = total % sequence_tokens or sequence_tokens
                for piece in range(-(-total // sequence_tokens)):
                    length = stop - start
                    rows.append((row, piece, start, length, ids[4 * start : 4 * stop], task, seen[length]))
                    seen[length] += 1
                    start, stop = stop, stop + sequence_tokens
            row, piece, start, length, ids, tasks, nth = zip(*rows, strict=True)
            as_long = lambda x: pa.array(x, pa.int64())
            return record(schema, part["id"].take(pa.array(row)), pa.array(piece, pa.int32()), as_long(start), as_long(length), ids, pa.array(tasks, pa.int32()), as_long(nth))

        return work

    pieces = map_texts(docs, begin, schema, id_col, text_col).withColumn("ids_crc32", F.crc32("ids"))
    return pieces if with_ids else pieces.drop("ids")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's pieces in sequences; one row per piece.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``;
    ``with_ids`` adds ``ids`` in that binary form. Null and empty texts are one end id. Repeated
    ids keep their rows. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(encoded_pieces(docs, tokenizer_file, sequence_tokens, end_id, with_ids, id_col, text_col), run_folder(spark, "pieces"))
    counts = pieces.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "_task", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_earlier"))
    histogram = np.zeros(sequence_tokens + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("_count").alias("n")).collect():
        histogram[row.length] = row.n
    runs = np.array(sorted(packing_plan(histogram)), np.int64).reshape(-1, 5)
    first_run = np.searchsorted(runs[:, 0], np.arange(sequence_tokens + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = np.asarray(batch["length"]), np.asarray(batch["_nth"]) + np.asarray(batch["_earlier"])
            at = np.zeros(len(lengths), np.int64)
            for n in np.unique(lengths):
                mine, begin = lengths == n, first_run[n]
                at[mine] = begin + np.searchsorted(runs[begin : first_run[n + 1], 1], ranks[mine], side="right") - 1
            sequence, offset = runs[at, 3] + ranks - runs[at, 1], runs[at, 4]
            kept = [i for i, name in enumerate(batch.schema.names) if name in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(sequence), pa.array(offset)], [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"])

    numbered = pieces.join(offsets, on=["length", "_task"])
    names = {"doc_id", "piece", "start", "length", "ids_crc32", "ids"}
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in numbered.schema.fields if f.name in names]
    return numbered.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))
