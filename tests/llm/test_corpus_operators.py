"""Corpus operators against brute force, round trips and held-out labels, and on odd rows."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from conftest import DATA_DIR
from tokenizers import Tokenizer

from vigil.llm import decontamination, packing, queries, secrets, simhash, token_store
from vigil.llm.perfect_hash import build_levels, find_slots

SF = f"{DATA_DIR}/sf0.01"
TOKENIZER = f"{os.environ.get('TOKENIZER_DIR')}/byte_bpe_50k.json"


def _ids(text, end):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4").tobytes()


def test_perfect_hash_fills_every_slot_once():
    codes = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(find_slots(build_levels(codes), codes)) == list(range(5000))


def test_token_store_round_trip(spark, odd_docs, scratch):
    folder = f"{scratch}/store"
    token_store.write_tokens(odd_docs, TOKENIZER, folder)
    rows = token_store.read_tokens(spark, folder).orderBy("start").collect()
    expected = Counter((r.doc_id, _ids(r.text, 2)) for r in odd_docs.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == expected
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert Counter(r.doc_id for r in token_store.read_tokens(spark, folder, [5, 7, 99]).collect()) == {5: 2, 7: 1}
    assert token_store.read_tokens(spark, folder, []).count() == 0


def test_packing_keeps_every_id_and_fills_sequences(spark, odd_docs):
    rows = packing.pack_documents(odd_docs, TOKENIZER, sequence_tokens=64, with_ids=True).orderBy("sequence_id", "offset").collect()
    ends = defaultdict(int)
    for row in rows:
        assert row.offset == ends[row.sequence_id] and row.ids_crc32 == zlib.crc32(row.ids)
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64
    assert sum(r.length for r in rows) * 4 == sum(len(_ids(r.text, 0)) for r in odd_docs.collect())


def test_packing_plan_is_close_to_the_lower_bound():
    lengths = np.minimum(np.random.default_rng(4).lognormal(6, 1, 30_000).astype(int) + 1, 2048)
    histogram = np.bincount(lengths, minlength=2049)
    runs = packing.packing_plan(histogram)
    assert sum(high - low for _, low, high, _, _ in runs) == 30_000
    assert max(s + high - low for _, low, high, s, _ in runs) <= 1.01 * lengths.sum() / 2048


def test_shards_are_contiguous_and_even(spark):
    rows = queries.sharded_documents(spark, SF).orderBy("doc_id").collect()
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)


def test_simhash_components_match_all_pairs(spark):
    rows = queries.similar_documents(spark, SF).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    for k, row in enumerate(rows):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[k]) <= 2)
        assert {rows[n].component_id for n in near} == {row.component_id}


def test_crowded_segments_give_the_same_links(spark):
    # Made-up fingerprints: many share a segment and differ in few bits.
    values = [(a << 32) | b for a in (5, 7, 1 << 31) for b in range(40)]
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "f long")
    expected = {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2}
    for crowded in (2, 1000):
        links = simhash.close_fingerprints(prints, crowded=crowded).collect()
        assert {frozenset((r.a % 2**64, r.b % 2**64)) for r in links} == expected


def test_overlaps_tolerate_a_changed_word(spark):
    item = [f"w{k}" for k in range(30)]
    changed = [*item[:14], "other", *item[15:]]
    docs = spark.createDataFrame([(1, "x y " + " ".join(changed)), (2, "w1 w2 w3 z " * 9), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1 w2")], "item_id long, text string")
    for words in (10, 1000):
        assert [(r.doc_id, r.item_id, r.start_word, r.n_words) for r in decontamination.find_overlaps(docs, items, block_words=words).collect()] == [(1, 7, 2, 30)]


def test_overlaps_are_found_wherever_the_changed_words_lie():
    for length in (*range(8, 14), 15):
        item = [f"w{k}" for k in range(length)]
        block = decontamination.ItemBlock([(1, item)])
        width = min(length, 13)
        for changed in combinations(range(width), width // 5):
            text = " ".join("other" if k in changed else w for k, w in enumerate(item[:width]))
            assert [found[0] for found in block.overlaps(f"x {text} y".encode())] == [0], (length, changed)


def test_short_items_are_found_as_whole_lines_or_documents():
    block = decontamination.ItemBlock([(1, ["who", "wrote", "it?"])])
    assert list(block.overlaps(b"a line\n Who wrote it? \nmore")) == [(0, 2, 3, 1.0)]
    assert list(block.overlaps(b"Who\nwrote it?")) == [(0, 0, 3, 1.0)]
    assert not list(block.overlaps(b"nobody knows who wrote it? or when")) and not list(block.overlaps(None))


def test_rule_counts_and_verdicts(spark):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{SF}/labels.parquet").collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{SF}/documents.parquet").collect()}
    right = []
    for row in queries.ruled_quality(spark, SF).collect():
        words = texts[row.doc_id].encode().split()
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        if row.doc_id in labels and not row.base_failed:
            right.append(row.kept == (labels[row.doc_id] == 1))
    assert np.mean(right) > 0.95


def test_held_out_labels(spark):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{SF}/labels.parquet").collect()}
    good = [r.predicted == labels[r.doc_id].quality for r in queries.scored_quality(spark, SF).collect() if r.held_out and r.doc_id in labels]
    assert np.mean(good) > 0.95
    toxic = [r.predicted == labels[r.doc_id].toxic for r in queries.scored_toxicity(spark, SF).collect() if r.held_out and r.doc_id in labels]
    assert np.mean(toxic) > 0.9


def test_secrets_are_found_and_masked(spark):
    # The keys, passwords and card numbers are made up for this test.
    rows = [(k, f"some text with password=ab{k:02d}f8c1d2e3a4b5c6 in it", "a") for k in range(30)]
    rows += [(100 + k, f"card 41111111{k:02d}111111 paid", "a") for k in range(30)] + [(200, None, None), (201, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secrets.find_secrets(docs, path_col="source")
    assert {r.doc_id for r in found.where("is_secret").collect()} == set(range(30))
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, found).collect()}
    assert masked[3] == "some text with password=[secret] in it" and masked[101] == rows[31][1] and masked[200] is None


def test_short_and_odd_secrets_are_found_and_masked(spark):
    # All passwords and keys are made up for this test.
    values = {
        1: "password=Summer24!x", 2: "pwd: Tr0ub4dor&3", 3: 'passphrase = "correct horse 7 battery"', 4: r"secret='a\Eb1'", 5: "see ghp_" + "abcdefghiJ" * 3 + "klmnop",
        6: "token=q1", 7: "password=letmein",
    }
    both = b"AKIA" + b"ABCD" * 4 + b"/wJalrXUtnFEMI7"
    assert secrets.key_like(both) == [(0, 20), (20, len(both))]
    rows = [(k, f"first {v} last, letmein Summer24!xy") for k, v in values.items()]
    rows += [(100 + k, f"first password=ab{k:02d}!c last") for k in range(30)] + [(200 + k, f"card 41111111{k:02d}111111 paid") for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.find_secrets(docs)
    assert {r.doc_id: r.secret for r in found.where("is_secret and doc_id < 100").collect()} == {
        1: "Summer24!x", 2: "Tr0ub4dor&3", 3: "correct horse 7 battery", 4: r"a\Eb1", 5: values[5][4:], 6: "q1", 7: "letmein",
    }
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, found).collect()}
    assert masked[1] == "first password=[secret] last, letmein Summer24!xy" and masked[4] == "first secret='[secret]' last, letmein Summer24!xy"
    assert masked[7] == "first password=[secret] last, letmein Summer24!xy"
    assert masked[3] == 'first passphrase = "[secret]" last, letmein Summer24!xy' and masked[200] == rows[-30][1]
