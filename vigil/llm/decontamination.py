"""Find training documents that contain passages of a benchmark, by spaced-seed hashing.

A spaced seed is a mask over a short stretch of words: the words at its ones are hashed, the others may
differ. Test items are hashed at every place under every mask, documents likewise, and equal hashes point to a
possible overlap even where single words were replaced. Around each hit the item is laid over the
document and the words are compared place by place. An overlap counts when some stretch of
``MIN_OVERLAP`` words (the whole item, if shorter) agrees in at least 80 percent of its places.

The test set is taken in blocks of a fixed number of words. Each block goes to every task, and the
documents are read once per block, so neither side has a size limit and no document is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vigil.llm.text_batches import map_texts, record
from vigil.sources.store import run_folder, stored

#: Masks by the number of words that must agree in 80 percent of their places. However the differing words lie in such
#: a stretch, at least one mask fits between them.
MASKS = {
    8: ("111111", "11001111", "11110011"),
    9: ("111111", "111000111"),
    10: ("110111", "1101011", "1100111"),
    11: ("1101111", "111100011", "1100011011"),
    12: ("11010111", "11101011", "1100100111"),
    13: ("11101111", "1100110111", "11101001011"),
}
MIN_OVERLAP = max(MASKS)
MIN_ITEM_WORDS = min(MASKS)
MIN_AGREEMENT = 0.8
BLOCK_WORDS = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | bytes | None) -> list[str]:
    """Lower-case words between white space."""
    return (text.decode() if isinstance(text, bytes) else text or "").lower().split()


def spaced_hashes(codes: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Places where every word under the mask's ones has a code above 0, and the hashes there."""
    places = len(codes) - len(mask) + 1
    if places < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    ones = [k for k, bit in enumerate(mask) if bit == "1"]
    known = codes > 0
    at = np.flatnonzero(np.logical_and.reduce([known[k : k + places] for k in ones]))
    hashes = np.full(len(at), int(mask, 2) + (len(mask) << 32), np.uint64)
    for k in ones:
        hashes = (hashes ^ codes[at + k].astype(np.uint64)) * _STEP
        hashes ^= hashes >> np.uint64(29)
    return at, hashes


class ItemBlock:
    """Hashed test items, each under the masks for its length. Items too short for masks are looked up as whole lines."""

    def __init__(self, items: list[tuple[object, list[str]]]):
        self.ids = [item for item, _ in items]
        self.vocabulary: dict[str, int] = {}
        self.codes = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32) for _, words in items]
        self.masks = sorted({mask for codes in self.codes for mask in MASKS.get(min(len(codes), MIN_OVERLAP), ())})
        self.short: dict[tuple[str, ...], list[int]] = {}
        for number, (_, words) in enumerate(items):
            if len(words) < MIN_ITEM_WORDS:
                self.short.setdefault(tuple(words), []).append(number)
        hashes, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for number, codes in enumerate(self.codes):
            for mask in MASKS.get(min(len(codes), MIN_OVERLAP), ()):
                at, found = spaced_hashes(codes, mask)
                hashes.append(found)
                places.append(at)
                owners.append(np.full(len(at), number))
        order = np.argsort(joined := np.concatenate(hashes), kind="stable")
        self.hashes, self.owners, self.places = joined[order], np.concatenate(owners)[order], np.concatenate(places)[order]

    def overlaps(self, text: bytes | None) -> Iterator[tuple[int, int, int, float]]:
        """Per item found in the text: its number, first word, words and share of equal words."""
        words = words_of(text)
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))
        laid: set[tuple[int, int]] = set()
        for mask in self.masks:
            at, hashes = spaced_hashes(codes, mask)
            low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
            for k in np.flatnonzero(high > low):
                hits = slice(low[k], high[k])
                laid.update(zip(self.owners[hits].tolist(), (at[k] - self.places[hits]).tolist(), strict=True))
        best: dict[int, tuple[int, int, float]] = {}
        for number, shift in laid:
            found = agreeing_stretch(self.codes[number], codes, shift)
            if found and (number not in best or (found[1], found[2], -found[0]) > (best[number][1], best[number][2], -best[number][0])):
                best[number] = found
        if self.short and words:
            begin = 0
            for line in [*map(words_of, text.splitlines()), words]:
                for number in self.short.get(tuple(line), ()):
                    best.setdefault(number, (begin % len(words), len(line), 1.0))
                begin += len(line)
        return ((number, *found) for number, found in sorted(best.items()))


def agreeing_stretch(item: np.ndarray, codes: np.ndarray, shift: int) -> tuple[int, int, float] | None:
    """The part of ``codes`` covered by agreeing windows when ``item`` lies at ``shift``, if there is one."""
    begin, end = max(0, shift), min(len(codes), shift + len(item))
    width = min(MIN_OVERLAP, len(item))
    if end - begin < width:
        return None
    equal = np.concatenate([[0], np.cumsum(codes[begin:end] == item[begin - shift : end - shift])])
    good = np.flatnonzero(equal[width:] - equal[:-width] >= MIN_AGREEMENT * width)
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + width
    return begin + first, last - first, float(equal[last] - equal[first]) / (last - first)


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, block_words: int) -> Iterator[ItemBlock]:
    """Test items in blocks of about ``block_words`` words."""
    items, held = [], 0
    for row in benchmark.select(item_col, text_col).toLocalIterator():
        words = words_of(row[1])
        if words:
            items.append((row[0], words))
            held += len(words)
        if held >= block_words:
            yield ItemBlock(items)
            items, held = [], 0
    if items:
        yield ItemBlock(items)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``(doc_id, item_id, start_word, n_words, agreement)``: the longest overlap of each document and item.

    Items of fewer than ``MIN_ITEM_WORDS`` words say too little to tell a leak from ordinary prose, so they count
    only as a whole line or a whole document. Null and empty items are left out. Null and empty documents overlap nothing. Repeated rows on
    either side each give their own rows.
    """
    item_type = benchmark.schema[item_col].dataType
    arrow_type = to_arrow_type(item_type)
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, item_id {item_type.simpleString()}, start_word long, n_words long, agreement double"
    folder = run_folder(docs.sparkSession, "decontamination")

    def searched(block: ItemBlock) -> DataFrame:
        held = docs.sparkSession.sparkContext.broadcast(block)

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            rows = [(row, *found) for row, text in enumerate(part["text"].to_pylist()) for found in held.value.overlaps(text)]
            row, number, start, length, share = zip(*rows, strict=True) if rows else ([],) * 5
            items = pa.array([held.value.ids[n] for n in number], arrow_type)
            return record(schema, part["id"].take(pa.array(row, pa.int64())), items, pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(share, pa.float64()))

        return map_texts(docs, lambda: work, schema, id_col, text_col)

    found = [stored(searched(block), f"{folder}/block-{k}") for k, block in enumerate(item_blocks(benchmark, item_col, item_text_col, block_words))]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_overlaps(docs: DataFrame, overlaps: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in no overlap; rows with a null id stay."""
    leaked = overlaps.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs[id_col] == leaked["_leaked"], "left_anti")
