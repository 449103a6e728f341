"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint holds the majority of each bit over the XXH64 hashes of its word
shingles. Two documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
documents linked directly or through others form one component.

Links are found without comparing all pairs. The fingerprint is cut into two 32-bit segments. If two
fingerprints differ in at most ``r`` bits, then the first segments differ in at most ``r // 2`` bits or
the second ones in at most ``r - r // 2 - 1``. Each fingerprint therefore looks up every value in those
two small Hamming balls in a table of segments, and whole fingerprints are compared for the matches.
A segment value shared by very many fingerprints would compare all of them with one another; those
fingerprints look up every whole fingerprint in their Hamming ball instead, which is exact too.

Copies share a fingerprint and are counted once, so a large group of copies costs one lookup.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.text_batches import map_texts, record
from vigil.operators.components import connected_components
from vigil.sources.store import run_folder, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
CROWDED = 1000
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: ASCII letters lower-cased, words split at ASCII white space.

    Repeated shingles count each time. Fewer words than a shingle give one shingle of all
    words; a text without words, or null, gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    total = len(words) - width + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", total)
    ones = np.zeros(64, np.int64)
    for begin in range(0, total, HASHES_AT_ONCE):
        part = hashes[begin : begin + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` for every row, the fingerprint as a signed 64-bit number."""

    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, fingerprint long"

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([simhash(t, shingle_words) for t in part["text"].to_pylist()], np.uint64).view(np.int64)
        return record(schema, part["id"], found)

    return map_texts(docs, lambda: work, schema, id_col, text_col)


def _ball(bits: int, radius: int) -> Column:
    """Every mask of ``bits`` bits with at most ``radius`` set, as an array of signed numbers."""
    masks = [sum(1 << b for b in chosen) for k in range(radius + 1) for chosen in combinations(range(bits), k)]
    return F.expr("array(" + ",".join(f"{m - (1 << 64) if m >> 63 else m}L" for m in masks) + ")")


def _segment(number: int) -> Column:
    return F.shiftrightunsigned("f", 32) if number == 0 else F.col("f").bitwiseAND(F.lit(0xFFFFFFFF))


def _segment_probes(prints: DataFrame, number: int, radius: int) -> DataFrame:
    """``(n, v, a)``: every value ``v`` within ``radius`` bits of segment ``number`` of each fingerprint ``a``."""
    values = F.transform(_ball(32, radius), lambda mask: _segment(number).bitwiseXOR(mask))
    return prints.select(F.lit(number).alias("n"), F.explode(values).alias("v"), F.col("f").alias("a"))


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the distinct fingerprints ``f`` that differ in 1 to ``max_bits`` bits.

    ``crowded`` only chooses between two exact ways: above so many fingerprints with one
    segment value, whole fingerprints are looked up.
    """
    table = prints.select(F.explode(F.array(*(F.struct(F.lit(n).alias("n"), _segment(n).alias("v")) for n in (0, 1)))).alias("s"), "f").select("s.*", "f")
    full = table.groupBy("n", "v").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > crowded).select("n", "v")
    radii = (max_bits // 2, max_bits - max_bits // 2 - 1)
    probes = reduce(DataFrame.unionByName, (_segment_probes(prints, n, radius) for n, radius in enumerate(radii) if radius >= 0))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    sparse = table.join(full, on=["n", "v"], how="left_anti").withColumnRenamed("f", "b")
    found = probes.join(sparse, on=["n", "v"]).where((F.col("a") != F.col("b")) & (apart <= max_bits)).select("a", "b")
    dense = table.join(full, on=["n", "v"], how="left_semi").select("f").distinct()
    looked_up = dense.select(F.col("f").alias("a"), F.explode(F.transform(_ball(64, max_bits), lambda m: F.col("f").bitwiseXOR(m))).alias("b")).where("a != b")
    found = found.unionByName(looked_up.join(prints.withColumnRenamed("f", "b"), on="b", how="left_semi").select("a", "b"))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's own included. Null and
    empty texts have fingerprint zero and are linked like any other. Repeated ids keep their rows.
    A null id keeps its row and never names a component unless all its members are null.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), f"{folder}/fingerprints")
    prints = stored(marked.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    linked = connected_components(close_fingerprints(prints.select("f"), max_bits), f"{folder}/components")
    joined = prints.join(linked, prints.f == linked.node, "left").select("f", "first_id", F.coalesce("component", "f").alias("c"))
    names = joined.groupBy("c").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, on="c").select(F.col("f").alias("fingerprint"), "component_id")
    return marked.join(named, on="fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that name their component in ``groups``; all others of a component go.

    Repeated rows (same id and text) leave one. Rows with a null id belong to no group and stay. An id that
    stands for several texts goes only if each of them is a near copy of a document with a smaller id.
    """
    others = groups.groupBy(F.col("doc_id").alias("_other")).agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("_copied")).where("_copied")
    return docs.join(others, docs[id_col] == others["_other"], "left_anti").dropDuplicates([id_col, text_col])
