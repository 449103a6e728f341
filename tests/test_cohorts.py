"""Cohorts by conditions, and thresholds against the rule for contradictory cases."""

from vigil.config import BAD_CASE_MINIMUMS
from vigil.plans import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_conditions_in_any_order_and_none(spark, odd):
    first = _rows(jobs.cohort_profile(spark, odd))
    assert first == _rows(jobs.cohort_profile(spark, odd, conditions=jobs.COHORT[::-1]))
    assert _rows(jobs.cohort_profile(spark, odd, conditions=())) == _rows(jobs.reaction_profile(spark, odd))
    missing = _rows(jobs.cohort_profile(spark, odd, conditions=(("patients", "occurcountry", None),), entity="patients", feature="occurcountry"))
    whole = {r.value: r.cases for r in jobs.patient_profile(spark, odd).collect()}
    assert {v: n for v, n, _ in missing}[None] == whole[None]


def test_thresholds_agree_with_the_bad_cases(spark, sf001):
    cases = {(r.list_name, r.minimum): r.cases for r in jobs.bad_case_sensitivity(spark, sf001).collect()}
    drugs = jobs.cardinality_filter_job(spark, sf001)
    for name, column in (("route", "route_count"), ("manufacturer_name", "manufacturer_count"), ("product_type", "product_type_count")):
        minimum = BAD_CASE_MINIMUMS[name]
        assert cases[name, minimum] == drugs.where(f"{column} >= {minimum}").select("safetyreportid").distinct().count()
