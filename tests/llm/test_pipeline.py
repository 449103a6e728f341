"""The corpus pipeline over a small made-up corpus: what each stage takes out, changes and keeps."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vigil.llm import secrets, sharding, simhash

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
PASSAGE = "which river runs through the old town and under the seven stone bridges built by the first duke"


def _sentence(k, words=30):
    return " ".join(f"{('river', 'stone', 'garden', 'letter', 'winter')[(k + n) % 5]}{k * 31 + n * n}" for n in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: plain ones, insults, a near copy, an exact copy, a benchmark leak, passwords, and rows without text."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, _sentence(k)) for k in range(150)]
    rows += [(200 + k, f"{_sentence(200 + k, 12)} you vile stupid wretch {_sentence(300 + k, 6)}") for k in range(60)]
    rows += [(400, _sentence(7)), (401, f"{_sentence(1)} {PASSAGE} {_sentence(2, 9)}"), (404, None), (405, ""), (406, None)]
    rows += [(410 + k, f"{_sentence(410 + k)} password=ab{k:02d}f8c1d2e3a4b5c6 end") for k in range(20)]
    rows += [(440 + k, f"{_sentence(440 + k)} card 41111111{k:02d}111111 end") for k in range(20)]
    docs = [(k, t, "en", None if k % 7 == 0 else "web", None if t is None else len(t)) for k, t in rows]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(200 <= k < 260), 1) for k, _ in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_should(spark, corpus):
    docs, kept = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    texts = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    insults = set(range(200, 260))
    assert texts.keys() - kept["toxicity"].keys() == insults
    assert kept["toxicity"].keys() - kept["near_duplicates"].keys() == {400, 405, 406}
    assert kept["near_duplicates"].keys() - kept["decontamination"].keys() == {401}
    assert kept["secrets"].keys() == kept["decontamination"].keys()
    for k, row in kept["secrets"].items():
        secret = 410 <= k < 430
        assert row.text == (f"{_sentence(k)} password=[secret] end" if secret else texts[k])
        assert row.n_chars == (None if row.text is None else len(row.text))


def test_run_packs_every_kept_document(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus).orderBy("doc_id", "piece").collect()
    ids = defaultdict(bytes)
    for row in packed:
        ids[row.doc_id] += bytes(row.ids)
    assert len(ids) == 150 + 40 + 1
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for k in (3, 149, 445):
        text = _sentence(k) + (f" card 41111111{k - 440:02d}111111 end" if k > 440 else "")
        expected = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert ids[k] == b"".join(n.to_bytes(4, "little") for n in expected)


def test_stages_give_empty_results_for_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).count() == 0


def test_clashing_column_names_are_kept(spark):
    """Made-up rows whose further columns have the names that the operators use inside."""
    names = ("_id", "_secrets", "_other", "_copied", "_leaked", "_part", "_Bytes_before", "_rows_before", "_row", "_first", "bytes")
    rows = spark.createDataFrame([(1, "a password=ab12f8c1d2e3 b", 25), (2, "two", 3), (2, "other", 5), (None, None, None)], "doc_id long, text string, size int")
    docs = rows.select("*", *(F.lit(n).alias(n) for n in names))
    found = spark.createDataFrame([(1, "ab12f8c1d2e3", True)], "doc_id long, secret string, is_secret boolean")
    masked = secrets.mask_secrets(docs, found)
    assert masked.columns == docs.columns and {r.text for r in masked.collect()} == {"a password=[secret] b", "two", "other", None}
    groups = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (None, None)], "doc_id long, component_id long")
    assert simhash.keep_one_of_each(docs, groups).count() == 4
    assert simhash.keep_one_of_each(docs, groups.where("component_id = 1")).where("doc_id = 2").count() == 0
    sharded = sharding.assign_shards(docs, ["doc_id", "_part"], "size", shards=2)
    assert sharded.columns == [*docs.columns, "shard", "slot"] and sharded.where("_part = '_part' and bytes = 'bytes'").count() == 4
