"""Choose cases by conditions, and see what other bad-case thresholds would leave out."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.config import BAD_CASE_MINIMUMS, DEFAULT_CONFIG, CaseConfig
from vigil.functions.arrays import list_length
from vigil.operators.profiles import value_text

MAX_CONDITIONS = 62


def cohort_ids(tables: Mapping[str, DataFrame], conditions: Iterable[tuple[str, str, str | None]], cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ids of the cases that meet every condition ``(entity, feature, value)`` with at least one row of that entity.

    Values are compared exactly, as profiles show them; a null value asks for a missing one. Every row marks the
    conditions it meets as bits, and the bits of a case's rows are united before and after a single shuffle, so
    neither the number of conditions nor a case with very many rows adds joins or large groups.
    """
    conditions = list(dict.fromkeys(conditions))
    if not 0 < len(conditions) <= MAX_CONDITIONS:
        raise ValueError(f"a cohort takes 1 to {MAX_CONDITIONS} conditions, not {len(conditions)}")
    marks = []
    for entity in dict.fromkeys(entity for entity, _, _ in conditions):
        rows = tables[entity]
        met = [F.when(value_text(rows, name).eqNullSafe(F.lit(value)), F.lit(1 << bit)).otherwise(0).cast("long") for bit, (of, name, value) in enumerate(conditions) if of == entity]
        marks.append(rows.select(cfg.id_col, reduce(lambda a, b: a.bitwiseOR(b), met).alias("_met")).where("_met != 0"))
    united = reduce(DataFrame.unionByName, marks).groupBy(cfg.id_col).agg(F.bit_or("_met").alias("_met"))
    return united.where(F.col("_met") == (1 << len(conditions)) - 1).select(cfg.id_col)


def bad_case_sensitivity(reports: DataFrame, lists: Iterable[str] = tuple(BAD_CASE_MINIMUMS), cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(list_name, minimum, cases, deaths, case_share)``: what each minimum list length would exclude.

    One row per list and minimum from 1 to the longest list. Every case counts once, by its longest list of
    that name, and sums from the longest length down give all minimums at once. A length that no case has as its longest
    shares the counts of the next longer one.
    """
    lists = list(lists)
    drugs = F.col(f"{cfg.patient_col}.{cfg.drug_list}.{cfg.product_col}")
    longest = {name: F.coalesce(F.array_max(F.transform(drugs.getField(name), list_length)), F.lit(0)) for name in lists}
    died = F.coalesce(F.col(cfg.outcome_col) == F.lit(cfg.death_value), F.lit(False)).cast("long")
    per_case = reports.groupBy(cfg.id_col).agg(F.max(died).alias("_died"), *[F.max(size).alias(name) for name, size in longest.items()])
    sizes = F.explode(F.array(*[F.struct(F.lit(name).alias("list_name"), F.col(name).cast("int").alias("size")) for name in lists])).alias("_list")
    counted = per_case.select("_died", sizes).groupBy("_list.list_name", "_list.size").agg(F.count(F.lit(1)).alias("_cases"), F.sum("_died").alias("_deaths"))
    longer = Window.partitionBy("list_name").orderBy(F.desc("size"))
    whole = Window.partitionBy("list_name")
    before = F.coalesce(F.lag("size").over(Window.partitionBy("list_name").orderBy("size")), F.lit(0))
    summed = counted.select(
        "list_name", "size", before.alias("_before"), F.sum("_cases").over(longer).alias("cases"), F.sum("_deaths").over(longer).alias("deaths"), F.sum("_cases").over(whole).alias("_all")
    )
    steps = summed.where("size > 0").withColumn("minimum", F.explode(F.sequence(F.col("_before") + 1, F.col("size"))))
    return steps.select("list_name", "minimum", "cases", "deaths", (F.col("cases") / F.col("_all")).alias("case_share"))
