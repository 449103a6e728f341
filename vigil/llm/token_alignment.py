"""Line up the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so the places where a token of either ends cut them into the smallest groups
that match. Over long stretches both tokenizers agree and tokens match one to one. There the two arrays of
token ends are equal at a constant distance of indexes, so a stretch is jumped over by comparing ever longer
slices, then ever shorter ones. Where the ends differ, the one behind moves on until both meet again, and the
new distance holds for the next stretch.

How well two ids fit together shows in how many documents link them. These counts grow with the vocabularies and not with
the texts. They are looked up in tables of bounded size: if one can't hold them all, the documents'
links are read once for each table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vigil.llm.text_batches import map_texts, record
from vigil.llm.token_encoder import TextEncoder, shared_encoder
from vigil.sources.store import run_folder, stored

TABLE_PAIRS = 1 << 21
LARGE_GROUP = 1 << 16
_SEPARATORS = (b",", b"|", b";")


def byte_level_tokens(encoder: TextEncoder) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, which writes bytes without a visible sign as other characters."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    names = map(encoder.tokenizer.id_to_token, range(encoder.tokenizer.get_vocab_size()))
    return [bytes(byte_of[c] for c in name) if name and all(c in byte_of for c in name) else (name or "").encode() for name in names]


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece: ``▁`` stands for a space, ``<0x41>`` for one byte."""
    name = pieces.id_to_piece
    return [bytes([int(name(k)[3:5], 16)]) if pieces.is_byte(k) else name(k).replace("▁", " ").encode() for k in range(pieces.vocab_size())]


def vocabulary_size(piece_model_file: str) -> int:
    """How many pieces a model has."""
    return SentencePieceProcessor(model_file=piece_model_file).vocab_size()


def common_ends(ends: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens in each sequence that end where a token of the other does too.

    Both arrays rise and have the same last value.
    """
    left, right, runs = ends.tolist(), others.tolist(), []
    # Different numbers behind the ends stop every comparison there.
    left_bytes, right_bytes = (np.append(x, stop).astype("<i8").tobytes() for x, stop in ((ends, -1), (others, -2)))
    i = j = 0
    while i < len(left):
        begin, at, there, width = i, 8 * i, 8 * j, 8
        while left_bytes[at : at + width] == right_bytes[there : there + width]:
            at, there, width = at + width, there + width, 2 * width
        while width > 8:
            width //= 2
            if left_bytes[at : at + width] == right_bytes[there : there + width]:
                at, there = at + width, there + width
        i, shift = at // 8, j - i
        runs.append((begin, shift, i - begin))
        j = i + shift
        if i < len(left):
            end, other = left[i], right[j]
            while end != other:
                if end < other:
                    i += 1
                    end = left[i]
                else:
                    j += 1
                    other = right[j]
    begins, shifts, sizes = np.array(runs, np.int64).reshape(-1, 3).T
    at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return at, at + np.repeat(shifts, sizes)


def linked_pairs(ids: np.ndarray, others: np.ndarray, cuts: np.ndarray, other_cuts: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair code and number of links between the ids of each group; a pair may come up several times."""
    begins, other_begins = (np.concatenate([[0], c[:-1] + 1]) for c in (cuts, other_cuts))
    sizes, other_sizes = cuts + 1 - begins, other_cuts + 1 - other_begins
    links = sizes * other_sizes
    large = np.flatnonzero(links > LARGE_GROUP)
    links[large] = 0
    group = np.repeat(np.arange(len(links)), links)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    row, column = np.divmod(nth, other_sizes[group])
    codes = ids[begins[group] + row] * vocabulary + others[other_begins[group] + column]
    parts = [(group, codes, np.ones(len(group), np.int64))]
    for g in large:
        (a, times), (b, other_times) = (np.unique(x[s : s + n], return_counts=True) for x, s, n in ((ids, begins[g], sizes[g]), (others, other_begins[g], other_sizes[g])))
        parts.append((np.full(len(a) * len(b), g), (a[:, None] * vocabulary + b).ravel(), np.outer(times, other_times).ravel()))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def align_tokens(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode a space and each text by both tokenizers and line up the tokens; one row per document.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and of the piece tokenizer, ``n_groups`` the groups and
    ``n_links`` the pairs of tokens that share one. ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2``.
    ``pairs`` holds the distinct linked id pairs as little-endian 64-bit numbers (first id times the size of the
    second vocabulary, plus second id) and ``times`` how often each is linked.

    Null and empty texts have no tokens, nor have texts that either tokenizer changes (``▁`` becomes a space).
    Repeated ids keep their rows, in no set order. An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"

    def begin():
        encoder, pieces = shared_encoder(byte_tokenizer_file), SentencePieceProcessor(model_file=piece_model_file)
        tokens = byte_level_tokens(encoder), piece_tokens(pieces)
        sizes = tuple(np.array([len(t) for t in found], np.int64) for found in tokens)
        joined, places = tuple(np.frombuffer(b"".join(found), "u1") for found in tokens), tuple(np.cumsum(n) - n for n in sizes)
        width = max(map(len, tokens))
        decimal = np.array([str(n).encode() + sep for sep in _SEPARATORS for n in range(width)])

        def spelled(ids: np.ndarray, kind: int) -> bytes:
            """The bytes of all tokens in a row."""
            lengths = sizes[kind][ids]
            return joined[kind][np.repeat(places[kind][ids] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())].tobytes()

        def encode(texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
            a = [np.frombuffer(ids, "<u4").astype(np.int64) for ids in encoder.encode(texts)]
            b = [np.array(ids, np.int64) for ids in pieces.encode([t[1:].decode() for t in texts], num_threads=1)]
            for row, text in enumerate(texts):
                if spelled(a[row], 0) != text or spelled(b[row], 1) != text:
                    a[row] = b[row] = np.zeros(0, np.int64)
            return a, b

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            found = encode([b" " + t if t else b"" for t in part["text"].to_pylist()])
            (a, a_stops), (b, b_stops) = ((np.concatenate(ids), np.cumsum([len(x) for x in ids])) for ids in found)
            cuts, other_cuts = common_ends(np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b]))
            group_stops = np.searchsorted(cuts, a_stops)

            # Each group's ids of both kinds in a row: an id stands behind the other kind's ids of all groups before.
            a_group, b_group = np.searchsorted(cuts, np.arange(len(a))), np.searchsorted(other_cuts, np.arange(len(b)))
            a_before, b_before = np.concatenate([[0], cuts + 1]), np.concatenate([[0], other_cuts + 1])
            order = np.zeros(len(a) + len(b), np.int64)
            a_names, b_names = a.copy(), b.copy()
            a_names[cuts] += width
            b_names[other_cuts] += 2 * width
            order[np.arange(len(a)) + b_before[a_group]] = a_names
            order[np.arange(len(b)) + a_before[b_group + 1]] = b_names
            stops = (a_stops + b_stops).tolist()
            groups = [decimal[order[s:e]].tobytes().translate(None, b"\0")[:-1].decode() for s, e in zip([0, *stops], stops, strict=False)]

            group, codes, times = linked_pairs(a, b, cuts, other_cuts, len(tokens[1]))
            owner = np.searchsorted(group_stops, group, side="right")
            order = np.lexsort((codes, owner))
            owner, codes, times = owner[order], codes[order], times[order]
            first = np.flatnonzero(np.concatenate([[len(codes) > 0], (np.diff(owner) != 0) | (np.diff(codes) != 0)])[: len(codes)])
            owner, codes = owner[first], codes[first].astype("<i8")
            times = np.add.reduceat(times, first).astype("<i8") if len(first) else times
            edges = np.searchsorted(owner, np.arange(part.num_rows + 1)).tolist()
            cut = lambda values: [values[s:e].tobytes() for s, e in zip(edges, edges[1:], strict=False)]
            links = [int(times[s:e].sum()) for s, e in zip(edges, edges[1:], strict=False)]
            counts = (np.diff(stops, prepend=0) for stops in (a_stops, b_stops, group_stops))
            return record(schema, part["id"], *(pa.array(c, pa.int64()) for c in counts), pa.array(links, pa.int64()), groups, pa.array(cut(codes), pa.binary()), pa.array(cut(times), pa.binary()))

        return work

    return map_texts(docs, begin, schema, id_col, text_col)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, documents)``: in how many rows of ``aligned`` each id pair is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, documents = np.unique(np.frombuffer(b"".join(batch["pairs"].to_pylist()), "<i8"), return_counts=True)
            yield record("pair long, documents long", pairs, documents.astype(np.int64))

    return aligned.select("pairs").mapInArrow(count, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))


def rate_links(aligned: DataFrame, vocabulary: int, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``times``.

    A link's count is the number of documents that link its two ids. ``count_sum`` adds up the counts of all links of
    a document. ``n_best`` counts the links whose second id is the best for their first id, or one of several
    equally good. ``vocabulary`` is the size of the second vocabulary. Workers hold the counts of about
    ``table_pairs`` pairs at a time.
    """
    spark = aligned.sparkSession
    folder = run_folder(spark, "token_links")
    zero = F.lit(0).cast("long")
    rated = stored(aligned.withColumns({"n_best": zero, "count_sum": zero}), f"{folder}/aligned")
    counts = stored(count_pairs(rated).withColumn("first", F.expr(f"pair div {vocabulary}")), f"{folder}/counts")
    bounds, held = [0], 0
    for row in counts.groupBy("first").agg(F.count(F.lit(1)).alias("n")).orderBy("first").toLocalIterator():
        if held and held + row.n > table_pairs:
            bounds, held = [*bounds, row["first"]], 0
        held += row.n
    schema = rated.schema

    def add_counts(low: int, high: int | None) -> DataFrame:
        inside = counts.where(F.col("first") >= low) if high is None else counts.where((F.col("first") >= low) & (F.col("first") < high))
        table = inside.select("pair", "documents").toArrow().sort_by("pair")
        pairs, documents = (np.asarray(table[name]) for name in ("pair", "documents"))
        firsts = np.flatnonzero(np.diff(pairs // vocabulary, prepend=-1))
        most = np.repeat(np.maximum.reduceat(documents, firsts), np.diff(firsts, append=len(pairs))) if len(pairs) else documents
        shared = spark.sparkContext.broadcast((pairs, documents, documents == most))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, counted, best = shared.value
            for batch in batches:
                sums = np.zeros((2, batch.num_rows), np.int64)
                for row, (pairs, times) in enumerate(zip(batch["pairs"], batch["times"], strict=True)):
                    pairs, times = (np.frombuffer(x.as_buffer(), "<i8") for x in (pairs, times))
                    begin, end = np.searchsorted(pairs, [known[0], known[-1] + 1]) if len(known) else (0, 0)
                    at, times = np.searchsorted(known, pairs[begin:end]), times[begin:end]
                    sums[:, row] = times @ best[at], times @ counted[at]
                added = {name: pa.array(np.asarray(batch[name]) + more) for name, more in zip(("n_best", "count_sum"), sums, strict=True)}
                yield pa.RecordBatch.from_arrays([added.get(name, batch[name]) for name in batch.schema.names], batch.schema.names)

        return rated.mapInArrow(look_up, schema)

    for k, low in enumerate(bounds[:-1]):
        rated = stored(add_counts(low, bounds[k + 1]), f"{folder}/rated-{k}")
    return add_counts(bounds[-1], None).drop("pairs", "times")
