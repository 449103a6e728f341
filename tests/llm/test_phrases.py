"""Mined phrases against plain counters over all phrases."""

import re
from collections import Counter, defaultdict

import numpy as np
from conftest import DATA_DIR

from vigil.llm import phrases, queries


def plain_phrases(rows, max_words=3, min_count=10, top=2000):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                found[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, counts in found.items():
        around = Counter()
        for words, n in counts.items():
            if len(words) > 2 and n >= min_count:
                for size in range(2, len(words)):
                    for k in range(len(words) - size + 1):
                        around[words[k : k + size]] = max(around[words[k : k + size]], n)
        scored = []
        for words, a in counts.items():
            if len(words) > 1 and a >= min_count and 100 * around[words] < 50 * a:
                cuts = [(counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))]
                left, right = min(cuts, key=lambda c: 10**6 * a * a // (c[0] * c[1]))
                scored.append((-(10**6 * a * a // (left * right)), -a, " ".join(words).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def test_query_matches_plain_counts(spark):
    for folder in ("sf0.01", "odd"):
        rows = spark.read.parquet(f"{DATA_DIR}/{folder}/documents.parquet").select("lang", "text").collect()
        assert sorted(map(tuple, queries.word_phrases(spark, f"{DATA_DIR}/{folder}").collect())) == plain_phrases(rows)


def test_border_failures_are_mended(spark, monkeypatch):
    # Made-up texts: without a sample nothing is proposed, so every longer phrase comes from a further pass.
    random = np.random.default_rng(3)
    rows = [(str(random.choice(["xx", "yy"])), " ".join(random.choice(["A", "b", "é", "d,", "e f", "g\tg\n"], 30))) for _ in range(60)]
    rows += [(None, "x x x x x x x x x x x x x"), ("xx", None), ("xx", ""), ("zz", " . "), (None, "one two three four. " * 12)]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "2 as size", "3 as phrase", "4 as rank")
    passes = []
    plain = phrases.map_languages
    monkeypatch.setattr(phrases, "map_languages", lambda *a: passes.append(a) or plain(*a))
    found = phrases.mine_phrases(docs, max_words=4, top=30, sample_share=0.0).collect()
    assert sorted(map(tuple, found)) == plain_phrases(rows, max_words=4, top=30)
    assert len(passes) == 5
    crowded = phrases.mine_phrases(docs, max_words=4, top=30, filter_bits=64).collect()
    assert sorted(map(tuple, crowded)) == sorted(map(tuple, found))


def test_wide_vocabularies_count_exactly():
    ids = np.random.default_rng(1).integers(1, 4, 500)
    starts, counts = phrases.distinct_phrases(ids, np.arange(496), 5, 1 << 20)
    plain = Counter(tuple(ids[k : k + 5]) for k in range(496))
    assert {tuple(ids[s : s + 5]): n for s, n in zip(starts, counts, strict=True)} == plain


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
