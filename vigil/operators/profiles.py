"""Feature profiles: cases and deaths per value of a column, leaving out bad cases.

A profile row is ``(value, cases, deaths)``; the long form used for every
feature at once is ``(entity, feature, value, cases, deaths)``. Values are
compared exactly (no trimming or case folding) and null is a group.

Plan shape, chosen for very large tables:

1. Bad report ids are removed with a left anti join (one shuffle by id, or a
   broadcast when adaptive execution measures the id set as small).
2. Patient rows are reduced to one outcome row per report id (row count,
   flagged rows, any death), so a drug or reaction never joins a repeated
   patient row.
3. Where the rows of a case then are, the values of all features are counted
   column by column (``value_counts``), and only these counts are moved. Rows
   are never multiplied by feature.
"""

from __future__ import annotations

from copy import copy
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from vigil.config import DEFAULT_CONFIG, ENTITIES, CaseConfig
from vigil.operators.value_counts import count_values


def bad_report_ids(badcases: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct report ids of the bad-cases table (partitioned by id for the anti join)."""
    return badcases.select(cfg.id_col).where(F.col(cfg.id_col).isNotNull()).distinct()


def exclude_bad_cases(df: DataFrame, bad_ids: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose report id is not a bad id; one bad drug removes every row of that id."""
    return df.join(bad_ids, on=cfg.id_col, how="left_anti")


def attach_outcome(children: DataFrame, patients: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Inner equi-join of child rows to patient rows on the id, adding the death flag.

    One row per matching pair: a report row stored k times repeats each child
    row k times; child rows without a patient row give nothing.
    """
    flags = patients.select(cfg.id_col, cfg.outcome_col)
    return children.join(flags, on=cfg.id_col, how="inner")


def patient_outcomes(patients: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per report id: patient ``rows``, ``flagged`` rows (flag not null) and ``died``."""
    flag = F.col(cfg.outcome_col)
    return patients.groupBy(cfg.id_col).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(flag).alias("_flagged"),
        F.max((flag == F.lit(cfg.death_value)).cast("int")).alias("_died"),
    )


def value_text(df: DataFrame, name: str):
    """A column as profile text: dates as ``yyyy-MM-dd``, other types cast to string."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, StringType):
        return c
    return c.cast("string")


def feature_values(df: DataFrame, features: Iterable[str], keep: Iterable[str]) -> DataFrame:
    """Long form ``(keep..., feature, value)``: one row per input row and feature; nulls kept.

    Rows are multiplied where they are. Unlike ``unpivot``, this keeps their partitioning by report id, so
    that counting per id needs no further shuffle of the multiplied rows.
    """
    values = [F.struct(F.lit(f).alias("feature"), value_text(df, f).alias("value")) for f in features]
    return df.select(*[F.col(k) for k in keep], F.inline(F.array(*values)))


def patient_profile_long(patients: DataFrame, features: Iterable[str], cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(feature, value, cases, deaths)`` over patient rows (bad cases already removed).

    cases = distinct ids with the value; deaths = distinct ids among rows with
    the value whose flag is exactly the death value.
    """
    died = (F.col(cfg.outcome_col) == F.lit(cfg.death_value)).cast("int")
    return count_values(patients, cfg.id_col, {f: value_text(patients, f) for f in features}, died)


def child_profile_long(
    children: DataFrame,
    outcomes: DataFrame,
    features: Iterable[str],
    cfg: CaseConfig = DEFAULT_CONFIG,
    deaths: str = "rows",
) -> DataFrame:
    """``(feature, value, cases, deaths)`` over child rows joined to patient outcomes.

    ``outcomes`` comes from ``patient_outcomes`` over patients without bad
    cases, so the inner join also drops bad ids and ids without a patient row.
    cases = distinct ids with the value. ``deaths="rows"`` counts joined
    child-patient rows whose flag is not null (it can exceed cases);
    ``deaths="distinct"`` counts distinct ids whose patient died.
    """
    if deaths not in ("rows", "distinct"):
        raise ValueError(f"deaths must be 'rows' or 'distinct', not {deaths!r}")
    features = list(features)
    joined = children.select(cfg.id_col, *[F.col(f"`{f}`") for f in features]).join(outcomes, on=cfg.id_col, how="inner")
    flags = F.col("_flagged") if deaths == "rows" else None
    return count_values(joined, cfg.id_col, {f: value_text(joined, f) for f in features}, F.col("_died"), flags)


def child_pair_profile(children: DataFrame, outcomes: DataFrame, first: str, second: str, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(first, second, cases, deaths)`` per pair of values in one child row; nulls are values, deaths count joined rows."""
    values = children.select(cfg.id_col, first, second)
    per_id = values.groupBy(cfg.id_col, first, second).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_id.join(outcomes, on=cfg.id_col, how="inner")
    return joined.groupBy(first, second).agg(F.count(F.lit(1)).alias("cases"), F.sum(F.col("_n") * F.col("_flagged")).cast("long").alias("deaths"))


def feature_catalog_names(tables: dict, cfg: CaseConfig = DEFAULT_CONFIG) -> dict:
    """``{entity: [feature, ...]}``: each table's columns minus its exclusion list."""
    return {
        entity: [c for c in tables[entity].columns if c not in set(cfg.exclusions(entity))]
        for entity in ENTITIES
    }


def feature_catalog(spark, tables: dict, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(entity, feature)`` rows derived from the tables' schemas."""
    names = feature_catalog_names(tables, cfg)
    rows = [(entity, feature) for entity in ENTITIES for feature in names[entity]]
    return spark.createDataFrame(rows, "entity string, feature string")


class Profiler:
    """Profiles over one set of case tables, sharing the bad-id and outcome plans."""

    def __init__(self, tables: dict, cfg: CaseConfig = DEFAULT_CONFIG):
        self.cfg = cfg
        self.tables = tables
        self.bad_ids = bad_report_ids(tables["badcases"], cfg)
        self.patients = exclude_bad_cases(tables["patients"], self.bad_ids, cfg)
        self.outcomes = patient_outcomes(self.patients, cfg)

    def of_cases(self, ids: DataFrame) -> Profiler:
        """The same profiles over the cases in ``ids`` only, with all their rows."""
        narrowed = copy(self)
        narrowed.patients = self.patients.join(ids, on=self.cfg.id_col, how="left_semi")
        narrowed.outcomes = patient_outcomes(narrowed.patients, self.cfg)
        return narrowed

    def features(self) -> dict:
        return feature_catalog_names(self.tables, self.cfg)

    def long(self, entity: str, features: Iterable[str], deaths: str = "rows") -> DataFrame:
        """``(feature, value, cases, deaths)`` for features of one entity."""
        features = list(features)
        if entity == "patients":
            return patient_profile_long(self.patients, features, self.cfg)
        return child_profile_long(self.tables[entity], self.outcomes, features, self.cfg, deaths)

    def profile(self, entity: str, feature: str, deaths: str = "rows") -> DataFrame:
        """``(value, cases, deaths)`` for one feature."""
        return self.long(entity, [feature], deaths).select("value", "cases", "deaths")

    def all_profiles(self) -> DataFrame:
        """``(entity, feature, value, cases, deaths)`` for every catalogued feature."""
        parts = [
            self.long(entity, names).select(F.lit(entity).alias("entity"), "feature", "value", "cases", "deaths")
            for entity, names in self.features().items()
            if names
        ]
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result
