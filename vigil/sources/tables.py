"""Parquet tables of a data folder: ``<root>/<name>.parquet``.

The three inputs are ``safety_reports`` (nested report rows), ``export_files``
(the delivery manifest) and ``raw_exports`` (raw JSON documents of the newest
deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORTS = "safety_reports"
MANIFEST = "export_files"
RAW_EXPORTS = "raw_exports"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder (schema from the Parquet footer)."""
    return spark.read.parquet(table_path(root, name))


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REPORTS)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MANIFEST)


def read_raw_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RAW_EXPORTS)


def year_file_ids(manifest: DataFrame, year: int) -> list:
    """File ids of one data year, from the manifest (one small row per delivered file)."""
    rows = manifest.where(F.col("data_year") == F.lit(year)).select("file_id").distinct().collect()
    return sorted(r.file_id for r in rows)


def year_scan(reports: DataFrame, manifest: DataFrame, year: int) -> DataFrame:
    """Report rows whose file belongs to ``year``, redelivered copies included.

    The year's file ids are resolved from the manifest first and pushed into
    the report scan as an ``IN`` filter, so Parquet row groups (and whole
    files, when reports are laid out per export file) of other years are
    skipped without being decoded.
    """
    ids = year_file_ids(manifest, year)
    return reports.where(F.col("file_id").isin(ids))
