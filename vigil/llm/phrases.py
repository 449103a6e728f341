"""Find words that belong together, by Toivonen's sampling method for frequent patterns.

A phrase can only be frequent when the phrases within it are. Counting every phrase of a corpus is wasteful, as most
occur once. So a sample of the documents proposes words and phrases that seem frequent, and a full pass counts exactly
these and their negative border: phrases that were not proposed although the two phrases one word shorter within
them were. When a phrase of the border turns out to be frequent, longer ones around it may have been missed. A
further pass then counts what the larger set of proposals adds, and so on until no border phrase is frequent any more.

The proposals travel as a bit table of fixed size. Places that phrases share by chance only make a pass count
more than it must. The table needs no room for the border: a task takes a phrase when both shorter ones are marked.
Each task adds up the phrases of some megabytes of text before it hands them on.

Most phrases of the border are rare. So the sample and the first full pass count numbers that stand for phrases, and only
what may be frequent by these is counted by its words, in the same pass that counts the first missed phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.text_batches import record, slices
from vigil.sources.store import run_folder, stored

SAMPLE_SHARE = 0.25
FILTER_BITS = 1 << 27
BYTES_AT_ONCE = 1 << 23
NO_LANGUAGE = "und"
_SEED = 42
_ROWS_AT_ONCE = 100_000
_STOPS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"." * 9 + b" ")
_COUNTS = "lang string, phrase string, n long"
_CODES = "code long, n long"


def words_of(texts: list[bytes]) -> pa.Array:
    """The words of all texts in a row, A-Z lower-cased, with a full stop where a piece ends and after each text."""
    data = np.frombuffer((b".".join(texts) + b".").lower().translate(_STOPS), "u1")
    inside, stop = data != ord(" "), data == ord(".")
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | stop[1:] | stop[:-1]
    before = np.cumsum(inside, dtype=np.int64)
    offsets = np.append(before[starts] - 1, before[-1])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def _turn(codes: np.ndarray) -> np.ndarray:
    return (codes << np.uint64(17)) | (codes >> np.uint64(47))


def phrase_code(lang: str, phrase: str) -> Column:
    """The number that stands for a phrase, as in ``candidates``."""

    def add(code: Column, word: Column) -> Column:
        return F.shiftleft(code, 17).bitwiseOR(F.shiftrightunsigned(code, 47)).bitwiseXOR(F.xxhash64(word))

    return F.aggregate(F.split(phrase, " ", -1), F.xxhash64(lang), add)


def marked(table: np.ndarray | None, codes: np.ndarray) -> np.ndarray:
    """Whether each phrase is in the table; without a table all are."""
    if table is None:
        return np.ones(len(codes), bool)
    places = codes & np.uint64(64 * len(table) - 1)
    return (table[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def distinct_phrases(ids: np.ndarray, starts: np.ndarray, size: int, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """A start of each distinct phrase of ``size`` words that begins at ``starts``, and how often it does."""
    if not len(starts):
        return starts, starts
    keys, values = ids[starts], vocabulary
    for k in range(1, size):
        if values * vocabulary >= 1 << 62:
            distinct, keys = np.unique(keys, return_inverse=True)
            values = len(distinct)
        keys, values = keys * vocabulary + ids[starts + k], values * vocabulary
    order = np.argsort(keys)
    edges = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return starts[order[edges]], np.diff(edges, append=len(keys))


def candidates(lang: str, texts: list[bytes], max_words: int, proposed: np.ndarray | None, counted: np.ndarray | None) -> Iterator[tuple]:
    """``(size, words, ids, codes, new, old)`` of the phrases in ``texts``, for each size up to ``max_words``.

    A phrase begins at each place of ``ids``, which are numbers of ``words``, and has its code there. ``new`` marks the phrases whose
    two parts, one word shorter, are both in the table ``proposed``, ``old`` those for which that held in ``counted`` already.
    """
    words = words_of(texts).dictionary_encode()
    names, ids = words.dictionary, np.asarray(words.indices).astype(np.int64)
    word_codes = np.fromiter((xxhash.xxh64_intdigest(w, _SEED) for w in names.to_pylist()), np.uint64, len(names))
    is_word = ids != names.index(b".").as_py()
    whole, codes = is_word, np.full(len(ids) + 1, xxhash.xxh64_intdigest(lang, _SEED), np.uint64)

    def within(table: np.ndarray | None) -> np.ndarray:
        inside = marked(table, codes)
        return whole & inside[:-1] & inside[1:]

    for size in range(1, max_words + 1):
        if size > 1:
            whole = whole[:-1] & is_word[size - 1 :]
        now = whole if size == 1 else within(proposed)
        old = np.zeros(len(whole), bool) if counted is None else whole if size == 1 else within(counted)
        codes = _turn(codes[:-1]) ^ word_codes[ids[size - 1 :]]
        yield size, names, ids, codes, now & ~old, old


def map_languages(docs: DataFrame, work: Callable[[str, list[bytes]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Call ``work`` with some megabytes of texts of one language at a time, for all of ``docs(lang, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for part in slices(batch, "text"):
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist(), strict=True):
                    held[lang].append(text or b"")
                    size += len(text or b"")
                if size >= BYTES_AT_ONCE:
                    for lang in list(held):
                        yield from work(lang, held.pop(lang))
                    size = 0
        for lang in list(held):
            yield from work(lang, held.pop(lang))

    return docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def count_codes(docs: DataFrame, max_words: int, proposed: np.ndarray | None = None) -> DataFrame:
    """``(code, n)``: occurrences of phrases of up to ``max_words`` words in ``docs(lang, text)``, by the code that stands for them.

    With a table ``proposed``, longer phrases count only if both phrases one word shorter within them are marked. Phrases that
    share a code by chance count together, so no count is too low.
    """
    table = docs.sparkSession.sparkContext.broadcast(proposed)

    def work(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        for _, _, _, codes, new, _ in candidates(lang, texts, max_words, table.value, None):
            found, counts = np.unique(codes[new], return_counts=True)
            for at in range(0, len(found), _ROWS_AT_ONCE):
                yield record(_CODES, found[at : at + _ROWS_AT_ONCE].view(np.int64), counts[at : at + _ROWS_AT_ONCE].astype(np.int64))

    return map_languages(docs, work, _CODES).repartition("code").groupBy("code").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, max_words: int, proposed: np.ndarray, counted: np.ndarray, with_counted: bool) -> DataFrame:
    """``(lang, phrase, n, size)``: occurrences of the phrases that ``proposed`` adds to those of ``counted`` (see ``candidates``).

    ``with_counted`` adds the phrases of ``counted`` that are marked in ``proposed`` themselves, and for each language all
    words together, as the empty phrase of size 0.
    """
    tables = docs.sparkSession.sparkContext.broadcast((proposed, counted))

    def work(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        proposed, counted = tables.value
        for size, names, ids, codes, taken, old in candidates(lang, texts, max_words, proposed, counted):
            if with_counted:
                taken |= old & marked(proposed, codes)
                if size == 1:
                    yield record(_COUNTS, [lang], [""], [int(old.sum())])
            starts, counts = distinct_phrases(ids, np.flatnonzero(taken), size, len(names))
            for at in range(0, len(starts), _ROWS_AT_ONCE):
                some, n = starts[at : at + _ROWS_AT_ONCE], counts[at : at + _ROWS_AT_ONCE]
                text = pc.binary_join_element_wise(*(names.take(pa.array(ids[some + k])) for k in range(size)), pa.scalar(b" ", pa.large_binary()))
                yield record(_COUNTS, pa.array([lang] * len(some), pa.string()), text.cast(pa.binary()).cast(pa.string()), n.astype(np.int64))

    # Tasks have added up their phrases, so rows go to their places before Spark adds up the rest.
    summed = map_languages(docs, work, _COUNTS).repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return summed.withColumn("size", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ", -1))))


def mark_places(codes: DataFrame, table: np.ndarray) -> np.ndarray:
    """``table`` with the places of all ``codes(code)`` marked as well."""
    place = F.col("code").bitwiseAND(F.lit(64 * len(table) - 1))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    marks = codes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = table.copy()
    table[np.asarray(marks["at"])] |= np.asarray(marks["bits"]).view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int, sample_share: float = SAMPLE_SHARE, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every phrase of ``docs(lang, text)`` with at least ``min_count`` occurrences and their exact number.

    Columns as for ``count_phrases``, the row for all words of a language included. The sample changes the
    number of passes over the texts, never the result.
    """
    folder = run_folder(docs.sparkSession, "phrases")
    sample = count_codes(docs.sample(sample_share, seed=_SEED), max_words - 1).where(F.col("n") >= max(2, int(min_count * sample_share / 2)))
    counted = mark_places(sample, np.zeros(filter_bits // 64, np.uint64))
    proposed, found = mark_places(count_codes(docs, max_words, counted).where(F.col("n") >= min_count), counted), []
    while not found or (proposed != counted).any():
        passed = count_phrases(docs, max_words, proposed, counted, not found).where((F.col("n") >= min_count) | (F.col("phrase") == ""))
        found.append(stored(passed, f"{folder}/pass-{len(found)}"))
        shorter = found[-1].where(F.col("size").between(1, max_words - 1)).select(phrase_code("lang", "phrase").alias("code"))
        counted, proposed = proposed, mark_places(shorter, proposed)
    return docs.sparkSession.read.schema(found[0].schema).parquet(*(f"{folder}/pass-{k}" for k in range(len(found))))


def score_cuts(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` of phrases of two or more words, by their weakest cut.

    A cut after some words gives the counts ``l`` and ``r`` of both parts, and with the phrase's own count ``a`` the score
    ``a * a / (l * r)`` in whole millionths. The lowest score counts, the shortest first part among equals.
    """
    words = F.split("phrase", " ", -1)
    part = lambda begin, length: F.array_join(F.slice(words, begin, length), " ")
    cuts = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counts = phrases.where("size > 0")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), on=["lang", side])
    # Decimals keep the products exact beyond 64 bits.
    score = F.expr("(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def most_frequent_around(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, around)``: the highest count among the longer phrases that hold each phrase of two or more words."""
    inner = "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), at -> array_join(slice(split(phrase, ' ', -1), at, n), ' '))))"
    longer = phrases.where("size > 2").select("lang", "n", F.explode(F.expr(inner)).alias("phrase"))
    return longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def mine_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, absorbed_percent: int = 50,
    sample_share: float = SAMPLE_SHARE, filter_bits: int = FILTER_BITS, lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score`` (see ``score_cuts``).

    Texts are cut into pieces at ``.,;:!?`` and line ends, pieces into words at spaces and tabs; A-Z is lower-cased. A phrase
    is two to ``max_words`` words in a row within a piece that occur ``min_count`` times or more, overlaps included. It is left
    out if a longer phrase around it has at least ``absorbed_percent`` percent of its occurrences. Phrases rank by score, then by
    count, then in byte order. ``n`` is the number of all words of the language.

    A null language counts as ``und``, a null text as empty. Repeated rows count each time. An empty table gives an
    empty result. ``filter_bits`` (a power of two) sets the size of the table that goes to all workers.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    phrases = frequent_phrases(texts, max_words, min_count, sample_share, filter_bits)
    scored = score_cuts(phrases).join(most_frequent_around(phrases), on=["lang", "phrase"], how="left")
    kept = scored.where(F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("a"))).drop("around")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each of many small groups first, so that no task ranks a whole language.
    kept = kept.withColumn("_group", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for groups in (["lang", "_group"], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    words = phrases.where("size = 0").select("lang", F.col("n"))
    return kept.join(words, on="lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
