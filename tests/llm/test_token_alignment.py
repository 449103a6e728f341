"""Aligned tokens against sets of byte offsets and plain counters."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter

import numpy as np
from conftest import DATA_DIR
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vigil.llm import queries, token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR")


def plain_groups(text, a, b):
    """Groups of ids between the byte offsets where tokens of both tokenizers end."""
    if not text:
        return []
    names = dict(zip([*"!\"#$%&'()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\\]^_`abcdefghijklmnopqrstuvwxyz{|}~"], range(33, 127)))
    others = [x for x in range(256) if not (33 <= x < 127 or 161 <= x < 173 or 174 <= x)]
    names |= {chr(x): x for x in range(161, 256) if x != 173} | {chr(256 + k): x for k, x in enumerate(others)}
    ids = a.encode(" " + text, add_special_tokens=False).ids
    left = [(k, bytes(names[c] for c in a.id_to_token(k))) for k in ids]
    pieces = [(k, b.id_to_piece(k)) for k in b.encode(text)]
    right = [(k, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()) for k, p in pieces]
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (left, right)):
        return []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (left, right)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for kind, side in enumerate((left, right)):
        for (k, _), end in zip(side, ends[kind], strict=True):
            groups[bisect_left(cuts, end)][kind].append(k)
    return groups


def expected_rows(texts):
    a, b = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    groups = [plain_groups(t, a, b) for t in texts]
    links = [Counter((x, y) for left, right in found for x in left for y in right) for found in groups]
    counts = Counter(pair for found in links for pair in found)
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for found, pairs in zip(groups, links, strict=True):
        told = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found)
        yield (
            sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), pairs.total(),
            sum(n for p, n in pairs.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in pairs.items()), hashlib.sha256(told.encode()).hexdigest() if found else "",
        )


def test_query_matches_plain_counts(spark):
    docs = spark.read.parquet(f"{DATA_DIR}/odd/documents.parquet").select("doc_id", "text").collect()
    rows = queries.aligned_tokens(spark, f"{DATA_DIR}/odd").collect()
    assert Counter(map(tuple, rows)) == Counter((d.doc_id, *e) for d, e in zip(docs, expected_rows([d.text for d in docs]), strict=True))


def test_odd_texts_and_small_tables(spark, odd_docs):
    more = spark.createDataFrame([(20, "a▁b"), (21, "<|endoftext|> <s>x</s>"), (22, "=" * 999 + "日本語 \u0000 🎉🎉"), (23, "  two  spaces\t\n ")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    files = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    rated = token_alignment.rate_links(token_alignment.align_tokens(docs, *files), 32_000, table_pairs=40)
    found = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in rated.collect()]
    texts = docs.collect()
    assert Counter(found) == Counter((d.doc_id, *e[:-1]) for d, e in zip(texts, expected_rows([d.text for d in texts]), strict=True))


def test_runs_are_skipped_exactly():
    random = np.random.default_rng(5)
    for size in (0, 1, 2, 50, 3000):
        for share in (0.02, 0.5, 0.98):
            a, b = (np.append(np.flatnonzero(random.random(size) < share), size) for _ in range(2))
            both = np.intersect1d(a, b)
            left, right = token_alignment.common_ends(a, b)
            assert a[left].tolist() == b[right].tolist() == both.tolist()
    assert token_alignment.common_ends(np.zeros(0, int), np.zeros(0, int))[0].tolist() == []


def test_large_groups_count_every_link():
    ids, others = np.arange(600) % 7, np.arange(500) % 3
    group, codes, times = token_alignment.linked_pairs(ids, others, np.array([599]), np.array([499]), 10)
    plain = Counter((x * 10 + y) for x in ids.tolist() for y in others.tolist())
    assert dict(zip(codes.tolist(), times.tolist(), strict=True)) == plain and set(group.tolist()) == {0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align_tokens(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    assert token_alignment.rate_links(aligned, 32_000).count() == 0
