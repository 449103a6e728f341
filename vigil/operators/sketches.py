"""Approximate, mergeable summaries.

* distinct reports per country with HyperLogLog sketches, built per
  (country, file) and merged, so sketches of new files can be added later
  without rereading old ones;
* onset-age quantiles per country with Spark's approximate percentile;
* heavy-hitter brands by exact map-side-combined counts (the number of
  distinct brands is small, so counting them exactly costs one partial
  aggregation and bounds nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog bucket count: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14
# Percentile accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def distinct_sketches(rows: DataFrame, group_col: str, item_col: str, part_col: str) -> DataFrame:
    """One HyperLogLog sketch of ``item_col`` per (group, part), for example per country and file."""
    return rows.groupBy(group_col, part_col).agg(F.hll_sketch_agg(item_col, HLL_LG_K).alias("sketch"))


def merge_distinct_sketches(sketches: DataFrame, group_col: str) -> DataFrame:
    """Merge per-part sketches per group and estimate the distinct count."""
    merged = sketches.groupBy(group_col).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(group_col, F.hll_sketch_estimate("sketch").cast("long").alias("estimate"))


def approx_quantiles(rows: DataFrame, group_col: str, value_col: str, quantiles=(0.5, 0.9)) -> DataFrame:
    """``n`` and approximate quantiles of ``value_col`` per group (null values left out)."""
    known = rows.where(F.col(value_col).isNotNull())
    agg = known.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, list(quantiles), PERCENTILE_ACCURACY).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group_col, "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(items: DataFrame, item_col: str, total: int, share: float = 0.01) -> DataFrame:
    """Items making up at least ``share`` of ``total`` rows, with their counts (null items never returned)."""
    counts = items.groupBy(item_col).agg(F.count(F.lit(1)).alias("count_estimate"))
    return counts.where(F.col(item_col).isNotNull() & (F.col("count_estimate") >= F.lit(share * total)))
