"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration.

Each text is read once and reduced to a few statistics. Random Fourier features of the standardised
statistics approximate a Gaussian kernel, so a linear ridge fit on them bends like a kernel machine. The
normal equations are sums over rows: every task adds up its own rows and sends one small matrix. Isotonic
regression then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text_batches import map_texts, record
from vigil.sources.store import run_folder, stored

FEATURES = 192
KERNEL_WIDTH = 3.0
RIDGE = 1.0
TRAINING_ROWS = 100_000
TRAINING_TASKS = 16
CALIBRATION_BINS = 1000
BLOCK_BYTES = 256

STATISTICS = (
    "log_words", "word_bytes", "distinct_words", "top_word", "equal_neighbours", "repeated_pairs", "repeated_lines", "line_words",
    "capitals", "digits", "symbols", "marks", "most_capitals", "most_symbols", "most_marks",
)

#: Kinds of bytes: 1 capital, 2 digit, 3 symbol, 4 other punctuation, 0 anything else.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_KIND[list(b"0123456789")] = 2
_KIND[list(b"#*$%&|<>{}[]\\^~=_+@/")] = 3
_KIND[list(b"!?;:\"'()")] = 4


def statistics(text: bytes | None) -> list[float]:
    """The ``STATISTICS`` of one whole text; all zero for null and texts without words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    blocks = np.arange(0, len(kinds), BLOCK_BYTES)
    sizes = np.diff(np.append(blocks, len(kinds)))
    counts = np.stack([np.add.reduceat((kinds == k).astype(np.int32), blocks) for k in (1, 2, 3, 4)])
    shares = counts.sum(axis=1) / len(kinds)
    most = (counts / np.maximum(sizes, BLOCK_BYTES // 2)).max(axis=1)
    seen = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    equal = sum(map(bytes.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        np.log1p(n), sum(map(len, words)) / n, len(seen) / n**0.5, max(seen.values()) / n, equal / n, 1 - (pairs + 1) / n, 1 - len(set(lines)) / len(lines),
        np.log1p(n / len(lines)), *shares, most[0], most[2], most[3],
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``x``, the statistics of every row's text."""
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, x array<double>"

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        return record(schema, part["id"], pa.array([statistics(t) for t in part["text"].to_pylist()], pa.list_(pa.float64())))

    return map_texts(docs, lambda: work, schema, id_col, text_col)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


class FourierRidge:
    """Raw and calibrated scores of statistics."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.centre, self.spread = centre, np.where(spread > 1e-9, spread, 1.0)
        self.frequencies = random.normal(size=(len(centre), FEATURES)) / KERNEL_WIDTH
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.raw_steps, self.probabilities = np.array([0.0]), np.array([0.5])

    def features(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.centre) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * (2 / FEATURES) ** 0.5
        return np.concatenate([waves, np.ones((len(x), 1))], axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), self.raw_steps, self.probabilities)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares."""
    merged: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        merged.append([value, weight, 1])
        while len(merged) > 1 and merged[-2][0] >= merged[-1][0]:
            v, w, n = merged.pop()
            last = merged[-1]
            merged[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.concatenate([np.full(n, v) for v, _, n in merged])


def fit(labelled: DataFrame, model: FourierRidge) -> FourierRidge:
    """Fit weights and calibration to ``labelled (x, y)``, ``y`` being 0 or 1."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z, y = model.features(_matrix(batch["x"])), np.asarray(batch["y"], float)
            total += z.T @ np.column_stack([z, y])
        yield record("total binary", [total.tobytes()])

    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for row in labelled.repartition(TRAINING_TASKS).mapInArrow(sums, "total binary").toLocalIterator():
        total += np.frombuffer(row.total).reshape(total.shape)
    penalty = RIDGE * np.diag(np.append(np.ones(FEATURES), 1e-6))
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(_matrix(batch["x"]))
            yield record("step long, y long", np.floor(np.clip(raw, -0.5, 1.5) * CALIBRATION_BINS / 2).astype(np.int64), np.asarray(batch["y"], np.int64))

    steps = labelled.mapInArrow(binned, "step long, y long").groupBy("step").agg(F.sum("y").alias("good"), F.count("y").alias("n")).orderBy("step").collect()
    if steps:
        n = np.array([row.n for row in steps], float)
        model.raw_steps = (np.array([row.step for row in steps]) + 0.5) * 2 / CALIBRATION_BINS
        model.probabilities = isotonic(np.array([row.good for row in steps]) / n, n)
    return model


def score_quality(
    docs: DataFrame, labels: DataFrame, label_col: str, held_out: Column, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """``(doc_id, held_out, score)`` for every row; ``score`` is the probability of label 1.

    ``held_out`` is a condition on ``doc_id``; labels of such rows are never read. About ``training_rows``
    labelled rows, chosen by a hash of their id, are used at most. Without any labels every score
    is 0.5. Null and empty texts are scored by their statistics, which are all zero.
    """
    known = stored(document_statistics(docs, id_col, text_col), run_folder(docs.sparkSession, "quality_statistics"))
    held_out = F.coalesce(held_out, F.lit(False))
    usable = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("y")).where(F.col("y").isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
    share = min(1.0, training_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    moments = known.agg(*(measure(F.col("x")[k]) for measure in (F.avg, F.stddev_pop) for k in range(len(STATISTICS)))).first()
    centre, spread = np.array([m or 0.0 for m in moments]).reshape(2, -1)
    model = fit(known.join(chosen, on="doc_id").select("x", "y"), FourierRidge(centre, spread))
    schema = f"doc_id {known.schema['doc_id'].dataType.simpleString()}, score double"

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record(schema, batch["doc_id"], model.score(_matrix(batch["x"])))

    return known.mapInArrow(scored, schema).select("doc_id", held_out.alias("held_out"), "score")
