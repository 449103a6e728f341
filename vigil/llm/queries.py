"""One query per corpus operator: whole tables of a data folder in, the operator's result out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, packing, phrases, quality_classifier, quality_rules, secrets, sharding, simhash, token_alignment, token_store, toxicity, url_filter
from vigil.sources.store import run_folder

#: Hosts and the beginnings of paths under them that are allowed or blocked.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(folder: str | None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def stored_token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token store of all documents, look every document up and sum up its ids."""
    folder = run_folder(spark, "token_store")
    token_store.write_tokens(_table(spark, root, "documents"), _tokenizer(tokenizer_dir), folder)
    return token_store.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the component of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _tokenizer(tokenizer_dir))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, in 16 contiguous shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(sized, ["doc_id", "text_crc32"], "size")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def ruled_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, hard limits and weakly supervised verdict on the quality of every document."""
    judged = quality_rules.judge_quality(_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the place and share of agreement."""
    return decontamination.find_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality for every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = quality_classifier.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), "quality", held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability of toxicity for every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"), "toxic", held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Key-like strings of all documents with the probability that each is a secret."""
    return secrets.find_secrets(_table(spark, root, "documents"), path_col="source")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, root, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual the linked ids are."""
    pieces = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    aligned = token_alignment.align_tokens(_table(spark, root, "documents"), _tokenizer(tokenizer_dir), pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rated = token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"), token_alignment.vocabulary_size(pieces))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def word_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return phrases.mine_phrases(_table(spark, root, "documents"))
