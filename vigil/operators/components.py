"""Groups of cases that point to one another as duplicates.

Case A links to case B when a row of A names, as its duplicate number, the
company number of a row of B (A differs from B). Linking every referrer to
every holder of a number would emit all pairs of a hot number, so the graph
is built as a star instead: each qualifying number becomes a hub joined to
every case that refers to it or carries it. A number qualifies when at least
one case refers to it, at least one carries it and they are not all one case;
then all of them are linked, so the hub's star has the same connected
components as the pairwise links.

Components are found by alternating star steps (:func:`connected_components`),
each round written to the shared store.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, CaseConfig
from vigil.sources.store import stored


def duplicate_hubs(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Edges ``(case, hub)`` of the star graph (distinct)."""
    refs = reports.select(
        F.col(cfg.id_col).alias("case"), F.col("reportduplicate.duplicatenumb").alias("hub"), F.lit(1).alias("_ref"), F.lit(0).alias("_own")
    )
    owns = reports.select(F.col(cfg.id_col).alias("case"), F.col("companynumb").alias("hub"), F.lit(0).alias("_ref"), F.lit(1).alias("_own"))
    ends = refs.unionByName(owns).where(F.col("hub").isNotNull() & F.col("case").isNotNull())
    per_end = ends.groupBy("hub", "case").agg(F.max("_ref").alias("_ref"), F.max("_own").alias("_own"))
    per_hub = per_end.groupBy("hub").agg(
        F.max("_ref").alias("_any_ref"), F.max("_own").alias("_any_own"), F.count(F.lit(1)).alias("_cases")
    )
    qualifying = per_hub.where((F.col("_any_ref") == 1) & (F.col("_any_own") == 1) & (F.col("_cases") >= 2)).select("hub")
    return per_end.join(qualifying, on="hub", how="left_semi").select("case", "hub")


def _with_reverse(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = _with_reverse(links)
    least = around.groupBy("a").agg(F.min("b").alias("m"))
    joined = around.join(least, on="a").where(F.col("b") > F.col("a"))
    return joined.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (``a > b`` in every link)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(least, on="a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``links (a, b)``.

    ``component`` is the smallest node reachable, the node itself included. Links with a null
    end are left out, self links keep their node. Large-star and small-star steps alternate
    until no link changes; the number of rounds grows with the logarithm of a chain's length and has
    no limit. Each round is written below ``folder`` (a shared store), so plans stay short.
    """
    ends = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    ends = stored(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/links")
    alone = ends.where(F.col("a") == F.col("b")).select("a", "b")
    current, before = ends.where(F.col("a") != F.col("b")), None
    for round_no in itertools.count():
        current = stored(_small_star(_large_star(current)), f"{folder}/round-{round_no}")
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = current.unionByName(current.select(F.col("b").alias("a"), "b")).unionByName(alone)
    return nodes.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def duplicate_case_groups(reports: DataFrame, folder: str, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per linked case: its group id (smallest case id in byte order) and group size.

    Cases sort before hubs, so the smallest node of a component is its smallest case.
    """
    links = duplicate_hubs(reports, cfg).select(F.concat(F.lit("0"), "case").alias("a"), F.concat(F.lit("1"), "hub").alias("b"))
    nodes = connected_components(links, folder).where(F.col("node").startswith("0"))
    groups = nodes.select(F.substring("node", 2, 2**31 - 1).alias("case"), F.substring("component", 2, 2**31 - 1).alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, on="group_id").select(F.col("case").alias(cfg.id_col), "group_id", "group_size")
