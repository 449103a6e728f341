"""Contradiction checks and per-report ranks.

Ranks are computed without sending all rows of one report id to one task:
rows are first counted per (id, order value), which collapses repeats on the
map side, a running sum over those few distinct values gives each value's
rank, and the ranks are joined back. A hot report id (say, a third of all
drug rows) therefore costs one small window over its distinct values plus a
join that adaptive execution can split, instead of a single huge sort.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.config import BAD_CASE_MINIMUMS
from vigil.functions.arrays import list_length


def contradiction_test(lists: Mapping[str, Column], minimums: Mapping[str, int] = BAD_CASE_MINIMUMS) -> Column:
    """True when any list in ``lists`` has at least its minimum number of entries.

    Entries count as stored, repeats and nulls included; a null list never
    matches (``size`` of null is null here, so the test is null, not true).
    """
    tests = [F.coalesce(list_length(lists[name]) >= F.lit(n), F.lit(False)) for name, n in minimums.items()]
    return reduce(lambda a, b: a | b, tests)


def drug_contradicts(drug: Column, product_field: str = "product", minimums: Mapping[str, int] = BAD_CASE_MINIMUMS) -> Column:
    """Contradiction test for one drug struct (its product lists)."""
    product = drug.getField(product_field)
    return contradiction_test({name: product.getField(name) for name in minimums}, minimums)


def report_has_contradiction(
    drugs: Column, product_field: str = "product", minimums: Mapping[str, int] = BAD_CASE_MINIMUMS
) -> Column:
    """True when any drug of a report's drug list contradicts itself; evaluated in place, no explode.

    Each product list is taken out of the drugs on its own, so only these lists are read.
    """
    product = drugs.getField(product_field)
    tests = [F.coalesce(F.exists(product.getField(name), lambda entries: list_length(entries) >= F.lit(n)), F.lit(False)) for name, n in minimums.items()]
    return reduce(lambda a, b: a | b, tests)


def cardinality_filter(drugs: DataFrame, minimums: Mapping[str, int] = BAD_CASE_MINIMUMS) -> DataFrame:
    """Keep flattened drug rows whose product lists are long enough to contradict themselves."""
    return drugs.where(contradiction_test({name: F.col(name) for name in minimums}, minimums))


def rank_in_group(
    df: DataFrame,
    group_col: str,
    order_col: str,
    out_col: str = "index",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: the SQL ``rank()`` of each row within ``group_col`` by ``order_col``.

    Ascending in byte order, nulls first; equal values share a rank and the
    next rank skips (1, 1, 3). Equivalent to
    ``rank() over (partition by group order by value asc nulls first)``
    but skew-safe (see the module note). ``keys`` may supply the
    ``(group, order value)`` rows from a narrower projection of the same
    source (one row per row of ``df``), so counting reads fewer columns.
    """
    keys = df.select(group_col, order_col) if keys is None else keys
    counts = keys.groupBy(group_col, order_col).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group_col).orderBy(F.col(order_col).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        F.col(group_col).alias("_g"),
        F.col(order_col).alias("_v"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + F.lit(1)).cast("int").alias(out_col),
    )
    joined = df.join(
        ranks,
        (df[group_col].eqNullSafe(ranks["_g"])) & (df[order_col].eqNullSafe(ranks["_v"])),
        "inner",
    )
    return joined.drop("_g", "_v")


def number_in_group(
    df: DataFrame,
    group_col: str,
    order_cols: Iterable[str],
    out_col: str = "index",
) -> DataFrame:
    """Number rows 1, 2, 3 ... without gaps within ``group_col`` by ``order_cols``.

    Order columns sort ascending with nulls first. Rows tied on every order
    column must be interchangeable (identical in the columns kept), because
    the result holds one row per distinct key, repeated as often as it
    occurred, each copy with its own number. Copies are collapsed by a
    map-side count before any shuffle, so a large set of identical rows never
    lands on one task. Nor does a large group: rows are numbered within their
    group and all order columns but the last, and the rows that come before are
    added from counts, one order column after the other.
    """
    keys = [group_col, *order_cols]
    kept = [c for c in df.columns if c not in keys]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in kept])

    def rows_before(prefix: list, size: str) -> Column:
        window = Window.partitionBy(*prefix[:-1]).orderBy(F.col(prefix[-1]).asc_nulls_first())
        return F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    placed = counted.withColumn("_before", rows_before(keys, "_copies"))
    for depth in range(len(keys) - 1, 1, -1):
        prefix = keys[:depth]
        names = [f"_key{i}" for i in range(depth)]
        sizes = counted.groupBy(*prefix).agg(F.sum("_copies").alias("_size"))
        offsets = sizes.select(*[F.col(c).alias(n) for c, n in zip(prefix, names)], rows_before(prefix, "_size").alias("_offset"))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(prefix, names)])
        placed = placed.join(offsets, same).withColumn("_before", F.col("_before") + F.col("_offset")).drop("_offset", *names)
    first = (F.col("_before") + F.lit(1)).cast("int")
    last = (F.col("_before") + F.col("_copies")).cast("int")
    numbered = placed.withColumn(out_col, F.explode(F.sequence(first, last)))
    return numbered.select(*df.columns, out_col)
