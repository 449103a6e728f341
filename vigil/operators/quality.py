"""Data-quality views of the reports and the delivery manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, CaseConfig
from vigil.functions.dates import date_outcome, parse_report_date
from vigil.functions.text import normal_term
from vigil.operators.cleaning import report_has_contradiction


def date_quality_report(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows per (date column, outcome): full date, month only, invalid or missing."""
    texts = reports.select(*cfg.date_columns).unpivot([], list(cfg.date_columns), "column_name", "text")
    classified = texts.select("column_name", date_outcome(F.col("text")).alias("outcome"))
    return classified.groupBy("column_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def column_null_rates(tables: dict) -> DataFrame:
    """``(entity, column_name, rows, nulls)`` for every column of every table, one scan per table."""
    parts = []
    for entity, df in tables.items():
        names = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(f"`{c}`").isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(names)],
        )
        long = counts.unpivot(["_rows"], [f"_n{i}" for i in range(len(names))], "_slot", "nulls")
        mapping = F.create_map(*[x for i, c in enumerate(names) for x in (F.lit(f"_n{i}"), F.lit(c))])
        parts.append(
            long.select(
                F.lit(entity).alias("entity"),
                mapping[F.col("_slot")].alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col("nulls").cast("long").alias("nulls"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def manifest_reconciliation(manifest: DataFrame, reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each file's claimed result count against the report rows loaded from it."""
    loaded = reports.groupBy(F.col(cfg.file_col).alias("file_id")).agg(F.count(F.lit(1)).alias("_loaded"))
    claimed = manifest.where(F.col("meta_total").isNotNull()).select("file_id", "meta_total")
    joined = claimed.join(loaded, on="file_id", how="left")
    actual = F.coalesce(F.col("_loaded"), F.lit(0)).cast("long")
    difference = actual - F.col("meta_total")
    return joined.select(
        "file_id",
        "meta_total",
        actual.alias("actual_rows"),
        difference.alias("difference"),
        (difference != 0).alias("mismatch"),
    )


def late_reports(reports_with_arrival: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report rows received in a year before the data year of the file that carried them."""
    received = parse_report_date(F.col("receivedate"))
    rows = reports_with_arrival.select(cfg.id_col, cfg.file_col, received.alias("receivedate"), "data_year")
    late = rows.where(F.year("receivedate") < F.col("data_year"))
    return late.withColumn("years_late", (F.col("data_year") - F.year("receivedate")).cast("int"))


def redelivered_files(manifest: DataFrame) -> DataFrame:
    """Per path delivered more than once: copies, the kept (latest) file id and the dropped ids."""
    order = F.struct(F.col("arrived_at"), F.col("file_id"))
    grouped = manifest.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.max_by("file_id", order).alias("kept_file_id"),
        F.collect_list("file_id").alias("_all"),
    )
    repeated = grouped.where(F.col("copies") > 1)
    dropped = F.array_sort(F.filter("_all", lambda x: x != F.col("kept_file_id")))
    return repeated.select("file_path", "copies", "kept_file_id", dropped.alias("dropped_file_ids"))


def redelivery_dedupe(manifest: DataFrame, reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Redelivered paths with the report rows that the dropped deliveries carry."""
    paths = redelivered_files(manifest)
    dropped = paths.select("file_path", F.explode("dropped_file_ids").alias("file_id"))
    loaded = reports.groupBy(F.col(cfg.file_col).alias("file_id")).agg(F.count(F.lit(1)).alias("_rows"))
    per_path = (
        dropped.join(loaded, on="file_id", how="left")
        .groupBy("file_path")
        .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("dropped_rows"))
    )
    return paths.join(per_path, on="file_path", how="left").select(
        "file_path",
        "copies",
        "kept_file_id",
        "dropped_file_ids",
        F.coalesce(F.col("dropped_rows"), F.lit(0)).cast("long").alias("dropped_rows"),
    )


def remove_redelivered(reports: DataFrame, manifest: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Report rows without those of superseded deliveries of the same path."""
    dropped = redelivered_files(manifest).select(F.explode("dropped_file_ids").alias(cfg.file_col))
    return reports.join(dropped, on=cfg.file_col, how="left_anti")


def text_variant_terms(reactions: DataFrame, term_col: str = "reactionmeddrapt") -> DataFrame:
    """Normal forms of reaction terms written in at least two raw spellings.

    Counted in two levels, (normal, raw) then normal, so a frequent term is
    combined on the map side before any shuffle.
    """
    terms = reactions.where(F.col(term_col).isNotNull()).select(
        normal_term(F.col(term_col)).alias("normal_term"), F.col(term_col).alias("_raw")
    )
    spellings = terms.groupBy("normal_term", "_raw").agg(F.count(F.lit(1)).alias("_rows"))
    per_term = spellings.groupBy("normal_term").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("long").alias("rows")
    )
    return per_term.where(F.col("variants") >= 2)


def code_variants(rows: DataFrame, code_col: str = "occurcountry") -> DataFrame:
    """``(code, normal_code, rows)`` of codes as stored whose normal form has another spelling too; nulls are left out."""
    spellings = rows.where(F.col(code_col).isNotNull()).groupBy(code_col).agg(F.count(F.lit(1)).alias("rows"))
    spellings = spellings.withColumn("normal_code", normal_term(F.col(code_col)))
    several = spellings.groupBy("normal_code").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return spellings.join(several, on="normal_code").select(code_col, "normal_code", "rows")


def bad_case_rate_by_year(reports_with_arrival: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per data year: distinct reports, those with a contradictory drug in that year's rows, and the share."""
    drugs = F.col(f"{cfg.patient_col}.{cfg.drug_list}")
    rows = reports_with_arrival.where(F.col("data_year").isNotNull()).select(
        "data_year",
        cfg.id_col,
        report_has_contradiction(drugs, cfg.product_col, cfg.bad_case_minimums).cast("int").alias("_bad"),
    )
    per_case = rows.groupBy("data_year", cfg.id_col).agg(F.max("_bad").alias("_bad"))
    per_year = per_case.groupBy("data_year").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("_bad").cast("long").alias("bad_reports")
    )
    return per_year.withColumn("bad_share", F.col("bad_reports") / F.col("reports"))
