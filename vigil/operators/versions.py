"""Report versions, current cases and exact copies.

A case (report id) may be stored many times: as several versions, as exact
repeats inside one file and again in redelivered files. The current row of a
case is its highest version; ties go to the later-arriving file, then the
higher file id; rows still tied are identical.

All selections are single aggregations keyed by the report id (``max_by`` /
``min_by`` over an ordering struct), which Spark runs with partial
aggregation: each task keeps one candidate row per id before the shuffle, so
a case with very many rows costs no more shuffle than a case with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, CaseConfig
from vigil.operators.cleaning import report_has_contradiction


def version_number(c) -> Column:
    """Version text read as an integer; null when null or not an integer."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("int")


def with_arrival(reports: DataFrame, manifest: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report rows with their file's ``arrived_at`` and ``data_year`` (left join on the file id).

    The manifest has one small row per delivered file; adaptive execution
    broadcasts it when its measured size allows and shuffles otherwise.
    """
    files = manifest.select(F.col("file_id").alias(cfg.file_col), "arrived_at", "data_year")
    return reports.join(files, on=cfg.file_col, how="left")


def version_order(cfg: CaseConfig = DEFAULT_CONFIG) -> Column:
    """Ordering struct: has a version, the version, arrival time, file id (nulls rank lowest).

    Rows tied on all four should be identical copies; the death flag is a
    last tie-break so that even inconsistent copies give a repeatable choice.
    """
    version = version_number(F.col(cfg.version_col))
    return F.struct(
        version.isNotNull().alias("has_version"),
        F.coalesce(version, F.lit(0)).alias("version"),
        F.col("arrived_at"),
        F.col(cfg.file_col),
        F.col(cfg.outcome_col),
    )


def latest_report_versions(reports_with_arrival: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per report id: the current row's version, file id and death flag, and all ``rows``."""
    chosen = F.struct(
        version_number(F.col(cfg.version_col)).alias("version"),
        F.col(cfg.file_col).alias("file_id"),
        F.col(cfg.outcome_col).alias("seriousnessdeath"),
    )
    picked = reports_with_arrival.groupBy(cfg.id_col).agg(
        F.max_by(chosen, version_order(cfg)).alias("_current"),
        F.count(F.lit(1)).alias("rows"),
    )
    return picked.select(cfg.id_col, "_current.version", "_current.file_id", "_current.seriousnessdeath", "rows")


def current_rows(reports_with_arrival: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole current row of every case, with ``has_bad_drug``: any of the case's rows contradicts itself."""
    columns = [c for c in reports_with_arrival.columns]
    drugs = F.col(f"{cfg.patient_col}.{cfg.drug_list}")
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    picked = reports_with_arrival.groupBy(F.col(cfg.id_col).alias("_id")).agg(
        F.max_by(row, version_order(cfg)).alias("_current"),
        F.max(report_has_contradiction(drugs, cfg.product_col, cfg.bad_case_minimums)).alias("has_bad_drug"),
    )
    return picked.select("_current.*", "has_bad_drug")


def current_cases(reports_with_arrival: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG, exclude_bad: bool = True) -> DataFrame:
    """Current row per case; with ``exclude_bad``, cases with a contradictory drug in any row are left out.

    The contradiction test runs on each row's drug list in place (no
    explode) inside the same aggregation that picks the current row.
    """
    rows = current_rows(reports_with_arrival, cfg)
    if exclude_bad:
        rows = rows.where(~F.col("has_bad_drug"))
    return rows.drop("has_bad_drug")


def death_flag_revisions(reports_with_arrival: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cases whose current row reports a death and whose first row does not.

    The first row is the lowest version (null lowest), earlier arrival, then
    lower file id: the minimum of the same ordering the current row maximises.
    """
    snapshot = F.struct(
        version_number(F.col(cfg.version_col)).alias("version"),
        (F.col(cfg.outcome_col) == F.lit(cfg.death_value)).alias("died"),
    )
    order = version_order(cfg)
    picked = reports_with_arrival.groupBy(cfg.id_col).agg(
        F.min_by(snapshot, order).alias("_first"),
        F.max_by(snapshot, order).alias("_current"),
    )
    revised = picked.where(F.coalesce(F.col("_current.died"), F.lit(False)) & ~F.coalesce(F.col("_first.died"), F.lit(False)))
    return revised.select(
        cfg.id_col,
        F.col("_first.version").alias("first_version"),
        F.col("_current.version").alias("current_version"),
    )


def exact_duplicate_reports(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per set of identical report rows with more than one member.

    Rows are grouped by a SHA-256 digest of every column, nested lists and
    structs included (two nulls are equal), so whole rows are neither kept in
    memory nor moved. Rows differing only in the file id (redeliveries) are not copies.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in reports.columns])), 256)
    rows = reports.select(cfg.id_col, cfg.file_col, cfg.version_col, digest.alias("_digest"))
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(cfg.id_col, cfg.file_col, cfg.version_col, "copies")


def current_values(
    reports_with_arrival: DataFrame,
    values: dict,
    cfg: CaseConfig = DEFAULT_CONFIG,
    exclude_bad: bool = True,
) -> DataFrame:
    """``(id, value columns...)`` taken from each case's current row.

    ``values`` maps output names to Columns over a report row. They are taken
    before rows are grouped, so only those values are sorted and moved, not the
    lists they come from. With ``exclude_bad``, cases with a contradictory drug
    in any row are left out.
    """
    drugs = F.col(f"{cfg.patient_col}.{cfg.drug_list}")
    rows = reports_with_arrival.select(
        cfg.id_col,
        version_order(cfg).alias("_order"),
        F.struct(*[col.alias(name) for name, col in values.items()]).alias("_values"),
        report_has_contradiction(drugs, cfg.product_col, cfg.bad_case_minimums).alias("_bad"),
    )
    picked = rows.groupBy(cfg.id_col).agg(F.max_by("_values", "_order").alias("_current"), F.max("_bad").alias("_bad"))
    if exclude_bad:
        picked = picked.where(~F.col("_bad"))
    return picked.select(cfg.id_col, *[F.col(f"_current.{name}").alias(name) for name in values])


def pooled_sets(rows: DataFrame, keys: list, rank: Column, sets: dict, flags: dict | None = None) -> DataFrame:
    """``(keys..., sets..., flags...)`` from the rows of each key that rank highest, pooled where several do.

    ``sets`` maps names to list Columns, whose distinct entries are pooled, and ``flags`` maps names to numbers, of which the
    largest counts. Repeated rows are collapsed before they move, so many copies cost no more than one.
    """
    flags, keys = flags or {}, [F.col(k) for k in keys]
    pooled = [F.array_distinct(F.flatten(F.collect_set(c))).alias(name) for name, c in sets.items()]
    per_rank = rows.groupBy(*keys, rank.alias("_rank")).agg(*pooled, *[F.max(c).alias(name) for name, c in flags.items()])
    highest = per_rank.groupBy(*keys).agg(F.max_by(F.struct(*sets, *flags), "_rank").alias("_highest"))
    return highest.select(*keys, "_highest.*")
