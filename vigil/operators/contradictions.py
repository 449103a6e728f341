"""Reasons why a report contradicts itself.

Every report row is judged by itself and in place: no list is exploded, and only the fields that a test needs are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, CaseConfig
from vigil.functions.arrays import list_length
from vigil.functions.dates import full_date


def _any(tests: Column) -> Column:
    """True when a list of tests holds a true one; null tests and a null list count as false."""
    return F.coalesce(F.exists(tests, lambda t: F.coalesce(t, F.lit(False))), F.lit(False))


def _longer(lists: Column, least: int) -> Column:
    """For each of several lists, whether it has ``least`` entries or more."""
    return F.transform(lists, lambda entries: list_length(entries) >= least)


def contradictions(cfg: CaseConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """``{reason: test}`` over a report row; no test is ever null.

    The first reasons are the product lists that are too long for one drug. ``drug_dates`` is a drug that ends before it starts,
    ``drug_after_death`` one that starts after the patient's death, and ``death_flag`` a date of death without the
    flag for it. Dates count only when they name a day.
    """
    patient = F.col(cfg.patient_col)
    drugs, died = patient.getField(cfg.drug_list), patient.getField("patientdeath").getField("patientdeathdate")
    product, starts, ends = drugs.getField(cfg.product_col), drugs.getField("drugstartdate"), drugs.getField("drugenddate")
    too_long = {name: _any(_longer(product.getField(name), n)) for name, n in cfg.bad_case_minimums.items()}
    return too_long | {
        "drug_dates": _any(F.zip_with(starts, ends, lambda start, end: full_date(end) < full_date(start))),
        "drug_after_death": _any(F.transform(starts, lambda start: full_date(start) > full_date(died))),
        "death_flag": died.isNotNull() & ~F.coalesce(F.col(cfg.outcome_col) == cfg.death_value, F.lit(False)),
    }


def case_contradictions(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(id, reason, rows)``: how many rows of a case show each reason; rows count as stored, repeats and old versions too."""
    shown = F.filter(F.array(*(F.when(test, F.lit(reason)) for reason, test in contradictions(cfg).items())), lambda r: r.isNotNull())
    return reports.select(cfg.id_col, F.explode(shown).alias("reason")).groupBy(cfg.id_col, "reason").agg(F.count(F.lit(1)).alias("rows"))
