"""Prepare a corpus for training: from raw documents to packed token sequences.

``STAGES`` names the steps in order. Each takes ``(spark, docs, data folder)``, works on everything its
predecessor kept and returns a DataFrame; all but the last return the columns of ``documents``. ``run``
stores each stage's result and gives it to the next, so a lost executor never repeats earlier stages.

Null and empty texts are never toxic, leaked or secret; being alike, they count as near copies of one another. Rows with a null id pass
every stage. Repeated rows leave one. Further columns are kept under any name, and empty tables give empty results.

1. ``toxicity`` drops documents that the toxicity network rejects.
2. ``near_duplicates`` leaves one document of each group of near copies.
3. ``decontamination`` drops documents that hold passages of the benchmark.
4. ``secrets`` masks keys and passwords inside the texts.
5. ``packing`` encodes the texts and packs them into sequences of 2048 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, packing, secrets, simhash, toxicity
from vigil.sources.store import run_folder, stored

REJECTED_TOXICITY = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below ``REJECTED_TOXICITY``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_toxicity(docs, labels, "toxic", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    rejected = scored.where(F.col("score") >= REJECTED_TOXICITY).select("doc_id").distinct()
    return docs.join(rejected, on="doc_id", how="left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_overlaps(docs, decontamination.find_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets masked and ``n_chars`` brought up to date."""
    masked = secrets.mask_secrets(docs, secrets.find_secrets(docs, path_col="source"))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document piece with its token ids and its place in a training sequence."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
