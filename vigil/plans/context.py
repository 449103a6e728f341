"""Shared inputs of the per-query jobs: tables read once per job, built lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vigil.config import DEFAULT_CONFIG, CaseConfig
from vigil.operators.profiles import Profiler
from vigil.operators.versions import current_cases, with_arrival
from vigil.plans.case_tables import CaseTables, UnrankedTables, build_case_tables
from vigil.sources.tables import read_manifest, read_raw_exports, read_reports


class CaseData:
    """Lazy views over one data folder; nothing runs until an action."""

    def __init__(self, spark: SparkSession, root: str, cfg: CaseConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.root = root
        self.cfg = cfg

    @cached_property
    def reports(self) -> DataFrame:
        return read_reports(self.spark, self.root)

    @cached_property
    def manifest(self) -> DataFrame:
        return read_manifest(self.spark, self.root)

    @cached_property
    def raw_exports(self) -> DataFrame:
        return read_raw_exports(self.spark, self.root)

    @cached_property
    def tables(self) -> CaseTables:
        return build_case_tables(self.reports, self.cfg)

    @cached_property
    def profiler(self) -> Profiler:
        return Profiler(UnrankedTables(self.reports, self.cfg), self.cfg)

    @cached_property
    def reports_with_arrival(self) -> DataFrame:
        return with_arrival(self.reports, self.manifest, self.cfg)

    @cached_property
    def current(self) -> DataFrame:
        """Current row per case (highest version), bad cases left out."""
        return current_cases(self.reports_with_arrival, self.cfg, exclude_bad=True)
