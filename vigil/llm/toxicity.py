"""Toxicity scores of whole documents by a recurrent network over overlapping word windows.

Every word becomes a few numbers: how much the word itself, and the three-letter pieces it is made of, point to
toxic documents among the labelled ones. The network reads windows of 32 words that overlap by
8, so each passage of a text is scored, and the most toxic window decides for the document.

Learning uses a bounded sample of labelled documents. A label holds for a document, not a passage, so the
network learns from the windows whose words point to toxicity most: the top one of a toxic document,
the top one and one other of a clean one. A document's own label is taken out of the word counts while
learning from it; otherwise words seen once would look like proof.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.gated_network import GatedNetwork
from vigil.llm.text_batches import map_texts, record, slices
from vigil.sources.store import run_folder, stored

TRAINING_DOCUMENTS = 12_000
WINDOW, STRIDE = 32, 24
TRAINING_STEPS, DECAY = 400, 0.3
MIN_DOCUMENTS = 3
INPUTS = 4
WINDOWS_AT_ONCE = 4096
REMEMBERED_WORDS = 1 << 18

#: ASCII letters in lower case, digits and bytes above ASCII as they are, all else a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


def pieces_of(word: bytes) -> set[bytes]:
    """Three-byte pieces of a word, with its start and end marked."""
    marked = b"^" + word + b"$"
    return {b"~" + marked[k : k + 3] for k in range(len(marked) - 2)}


def evidence(counts: dict[bytes, tuple[int, int]], totals: tuple[int, int], own: int | None = None) -> dict[bytes, float]:
    """How much each counted word or piece points to toxic documents, as bounded log-odds against any document.

    ``counts`` holds clean and toxic documents by key. ``own`` is the label of the documents to be read, if
    they were counted themselves; each then takes itself out.
    """
    clean, toxic = np.array(list(counts.values()), float).reshape(-1, 2).T - np.array([[own == 0], [own == 1]], float)
    share = (totals[1] + 1) / (sum(totals) + 2)
    odds = np.log((np.maximum(toxic, 0) + 2 * share) / (np.maximum(clean, 0) + 2 * (1 - share)) * (1 - share) / share)
    return dict(zip(counts, (np.clip(odds, -2, 5) / 2).tolist(), strict=True))


class WordInputs(dict):
    """Row in ``table`` of each word's inputs; worked out on first sight, forgotten when full."""

    def __init__(self, known: dict[bytes, float]):
        super().__init__()
        self.known = known
        self.table = np.zeros((REMEMBERED_WORDS, INPUTS), np.float32)

    def __missing__(self, word: bytes) -> int:
        known = self.known.get
        marked = b"~^" + word + b"$"
        pieces = [known(b"~" + marked[k : k + 3], 0.0) for k in range(1, len(marked) - 2)]
        row = self[word] = len(self)
        self.table[row] = (known(word, 0.0), max(pieces), sum(pieces) / len(pieces), word in self.known)
        return row

    def rows(self, words: list[bytes]) -> np.ndarray:
        if len(self) + len(words) > REMEMBERED_WORDS:
            self.clear()
        if len(words) > len(self.table):
            self.table = np.zeros((len(words), INPUTS), np.float32)
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def windows_of(lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word places, mask and text number of all windows over texts laid end to end."""
    begins, ends, owners, first = [], [], [], 0
    for number, n in enumerate(lengths):
        if n:
            starts = np.append(np.arange(0, max(n - WINDOW, 0), STRIDE), max(n - WINDOW, 0)) + first
            begins.append(starts)
            ends.append(np.full(len(starts), first + n))
            owners.append(np.full(len(starts), number))
        first += n
    if not begins:
        return np.zeros((0, WINDOW), np.int64), np.zeros((0, WINDOW), np.float32), np.zeros(0, np.int64)
    places = np.concatenate(begins)[:, None] + np.arange(WINDOW)
    mask = places < np.concatenate(ends)[:, None]
    return np.where(mask, places, 0), mask.astype(np.float32), np.concatenate(owners)


def highest_odds(texts: list[bytes | None], inputs: WordInputs, network: GatedNetwork) -> np.ndarray:
    """Log-odds of each text's most toxic window; minus infinity without words."""
    words = [words_of(t) for t in texts]
    rows = inputs.rows([w for text in words for w in text])
    places, mask, owners = windows_of([len(w) for w in words])
    highest = np.full(len(texts), -np.inf)
    for begin in range(0, len(owners), WINDOWS_AT_ONCE):
        some = slice(begin, begin + WINDOWS_AT_ONCE)
        np.maximum.at(highest, owners[some], network.forward(inputs.table[rows[places[some]]], mask[some]))
    return highest


def count_words(sample: DataFrame) -> dict[bytes, tuple[int, int]]:
    """Clean and toxic documents of the sample by word and piece, for those in ``MIN_DOCUMENTS`` or more."""
    schema = "word binary, clean long, toxic long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for text, y in zip(batch["text"].to_pylist(), batch["y"].to_pylist(), strict=True):
                words = set(words_of(text))
                for key in words.union(*map(pieces_of, words)):
                    seen[key][y] += 1
        rows = iter(seen.items())
        while some := list(islice(rows, 50_000)):
            yield record(schema, [k for k, _ in some], [v[0] for _, v in some], [v[1] for _, v in some])

    counted = sample.mapInArrow(count, schema).groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    return {bytes(r.word): (r.clean, r.toxic) for r in counted.where(F.col("clean") + F.col("toxic") >= MIN_DOCUMENTS).toLocalIterator()}


def training_windows(sample: DataFrame, counts: dict, totals: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, masks and labels of the windows to learn from, two a document at most."""
    schema = "x binary, mask binary, y int"

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = [WordInputs(evidence(counts, totals, own)) for own in (0, 1)]
        for batch in batches:
            for text, y in zip(batch["text"].to_pylist(), batch["y"].to_pylist(), strict=True):
                words = words_of(text)
                if words:
                    rows = inputs[y].rows(words)
                    places, mask, _ = windows_of([len(words)])
                    x = inputs[y].table[rows[places]]
                    top = int((x[:, :, 0] * mask).max(axis=1).argmax())
                    chosen = [top] if y else sorted({top, len(words) % len(x)})
                    yield record(schema, [x[k].tobytes() for k in chosen], [mask[k].tobytes() for k in chosen], pa.array([y] * len(chosen), pa.int32()))

    found = sample.mapInArrow(choose, schema).collect()
    x, mask = (np.frombuffer(b"".join(r[k] for r in found), np.float32) for k in (0, 1))
    return x.reshape(-1, WINDOW, INPUTS), mask.reshape(-1, WINDOW), np.array([r.y for r in found], np.float32)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn log-odds into probabilities, by Newton steps with a weak pull to 1 and 0."""
    design, found, start = np.column_stack([x, np.ones(len(x))]), np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        pull = design.T @ (p - y) + found - start
        found = found - np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2), pull)
    return max(float(found[0]), 0.01), float(found[1])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
    training_documents: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """``(doc_id, held_out, score)`` for every row; ``score`` is the probability of label 1.

    ``held_out`` is a condition on ``doc_id``; labels of such rows are never read. About ``training_documents``
    labelled rows, chosen by a hash of their id, are used at most. Null texts and texts without
    words score 0. Without labels of both kinds nothing can be learnt and every score is 0.
    """
    spark, held_out = docs.sparkSession, F.coalesce(held_out, F.lit(False))
    named = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("y"))
    usable = named.where(F.col("y").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out)
    share = min(1.0, training_documents / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sample = stored(narrow.join(F.broadcast(chosen), on="doc_id").select("text", "y"), run_folder(spark, "toxicity_sample"))
    by_label = {r.y: r["count"] for r in sample.groupBy("y").count().collect()}
    totals = (by_label.get(0, 0), by_label.get(1, 0))
    schema = f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, score double"
    if not all(totals):
        return narrow.select("doc_id", held_out.alias("held_out"), F.lit(0.0).alias("score"))
    counts, network = count_words(sample), GatedNetwork(INPUTS)
    x, mask, y = training_windows(sample, counts, totals)
    network.train(x, mask, y, steps=TRAINING_STEPS, decay=DECAY)
    shared = spark.sparkContext.broadcast((evidence(counts, totals), network))

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = [WordInputs(evidence(counts, totals, own)) for own in (0, 1)]
        for part in (part for batch in batches for part in slices(batch, "text")):
            texts, labels_here = np.array(part["text"].to_pylist(), object), np.asarray(part["y"])
            for y in (0, 1):
                odds = highest_odds(list(texts[labels_here == y]), inputs[y], network)
                yield record("odds double, y int", odds, pa.array(np.full(len(odds), y, np.int32)))

    found = np.array([tuple(r) for r in sample.mapInArrow(calibrate, "odds double, y int").collect()])
    slope, shift = fit_logistic(*found[np.isfinite(found[:, 0])].T)

    def begin():
        known, network = shared.value
        inputs = WordInputs(known)

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            odds = highest_odds(part["text"].to_pylist(), inputs, network)
            score = np.where(np.isfinite(odds), 1 / (1 + np.exp(-np.clip(slope * odds + shift, -50, 50))), 0.0)
            return record(schema, part["id"], score)

        return work

    return map_texts(docs, begin, schema, id_col, text_col).select("doc_id", held_out.alias("held_out"), "score")
