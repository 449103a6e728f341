"""Feature profiles that follow a stream of report files and count each case once, by its current row.

Two tables keep the state, each with a folder ``epoch=N`` for every micro-batch:

* ``cases`` holds each delivered case's newest row of that micro-batch, in ranges of case ids
* ``changes`` holds what these rows added to the profiles and took from them

A micro-batch reads only the ranges of ``cases`` that its own cases fall into, so its cost follows the size of the delivery.
A repeated micro-batch ignores what it wrote before and replaces it. The current row is the greatest by a
fixed order, so neither the order of the files nor their split into micro-batches matters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, CaseConfig
from vigil.operators.versions import with_arrival
from vigil.plans.case_store import IDS_PER_RANGE, RANGE, id_range, row_rank
from vigil.plans.profile_changes import WEIGHT, add_profiles, profile_changes
from vigil.sources import store
from vigil.streaming.ingest import read_or_empty, run_to_end

PROFILE = "entity string, feature string, value string, cases long, deaths long"


def newest_rows(rows: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(id_range, id, current)``: the rank and content of the row that counts for each case of ``rows``.

    ``rows`` have their id range. Each range stays in one task, so that it can be stored without moving its rows again.
    """
    content = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != RANGE])
    return rows.repartition(RANGE).groupBy(RANGE, cfg.id_col).agg(F.max(F.struct(row_rank(cfg).alias("rank"), content.alias("row"))).alias("current"))


def outranked_rows(delivered: DataFrame, earlier: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(outranked)`` for each case in both tables: the lesser of its ``delivered`` row and its greatest ``earlier`` one.

    This is the row to take back once the delivered row has been added: the one it replaces, or itself if it is no newer.
    """
    key = [RANGE, cfg.id_col]
    known = earlier.join(delivered.select(*key), on=key, how="left_semi").groupBy(*key).agg(F.max("current").alias("known"))
    return delivered.join(known, on=key).select(F.least("current", "known").alias("outranked"))


def current_profiles(
    spark: SparkSession, reports: DataFrame, manifest: DataFrame, folder: str, checkpoint: str, ids_per_range: int = IDS_PER_RANGE, cfg: CaseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``(entity, feature, value, cases, deaths)`` over the current rows of all cases streamed so far.

    ``manifest`` tells when each file arrived. The profiles are stored in ``<folder>/profiles`` after every run; in between,
    ``add_profiles`` over ``<folder>/changes`` gives them. Rows without a case id are left out.
    """

    def update(batch: DataFrame, epoch_id: int) -> None:
        rows = with_arrival(batch.where(F.col(cfg.id_col).isNotNull()), manifest, cfg).drop("data_year")
        newest, path = newest_rows(rows.withColumn(RANGE, id_range(ids_per_range, cfg)), cfg), f"{folder}/cases/epoch={epoch_id}"
        store.write_parquet(newest, path, partition_by=RANGE)
        delivered = spark.read.schema(newest.schema).parquet(path)
        changes = delivered.select("current.row.*", F.lit(1).alias(WEIGHT))
        ranges = [row[RANGE] for row in delivered.select(RANGE).distinct().collect()]
        stored_cases = read_or_empty(spark, f"{folder}/cases", newest.withColumn("epoch", F.lit(0)).schema)
        earlier = stored_cases.where((F.col("epoch") < epoch_id) & F.col(RANGE).isin(ranges))
        if not earlier.isEmpty():
            outranked = store.stored(outranked_rows(delivered, earlier, cfg), f"{folder}/outranked/{uuid.uuid4().hex}")
            changes = changes.unionByName(outranked.select("outranked.row.*", F.lit(-1).alias(WEIGHT)))
        store.write_parquet(profile_changes(changes.drop("arrived_at"), cfg), f"{folder}/changes/epoch={epoch_id}")

    run_to_end(reports.writeStream.foreachBatch(update), checkpoint)
    store.write_parquet(add_profiles(read_or_empty(spark, f"{folder}/changes", PROFILE)), f"{folder}/profiles")
    return store.read_stored(spark, folder, "profiles")
