"""Values of current rows are picked without sorting or moving the lists of whole rows."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from vigil.operators import signals
from vigil.operators.versions import exact_duplicate_reports
from vigil.plans import jobs


def _moved(df):
    """What the first exchange by report id receives."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"SortAggregate\(key=\[safetyreportid[^\n]*functions=\[partial[^\n]*\n[^\n]*\n[^\n]*Project \[([^\n]*)", plan)


def test_lists_are_reduced_before_rows_are_sorted(spark, sf001):
    sorted_rows = _moved(jobs.polypharmacy_distribution(spark, sf001))
    assert sorted_rows and all(" AS _values" in columns for columns in sorted_rows)


def test_copies_are_found_without_grouping_whole_rows(spark):
    """Made-up rows that differ only in which nested value is null, and one real copy."""
    schema = "safetyreportid string, file_id long, safetyreportversion string, patient struct<a: string, drug: array<struct<x: string, y: string>>>"
    patients = [None, (None, None), (None, []), (None, [None]), (None, [(None, None)]), (None, [("v", None)]), (None, [(None, "v")]), ("v", None), ("null", None)]
    rows = [("1", 1, None, p) for p in patients] + [("1", 1, None, (None, [("v", None)])), ("1", 2, None, None)]
    copies = exact_duplicate_reports(spark.createDataFrame(rows, schema))
    assert [tuple(r) for r in copies.collect()] == [("1", 1, None, 2)]
    assert not re.search(r"HashAggregate\(keys=\[[^\n]*patient", copies._jdf.queryExecution().executedPlan().toString())


def test_prior_brand_risk_builds_no_whole_current_rows(spark, sf001, monkeypatch):
    expected = jobs._consistent_cases(spark, sf001).select(F.size(F.array_distinct(signals.brand_set())).alias("n")).agg(F.sum("n")).first()[0]
    monkeypatch.setattr(jobs, "_consistent_cases", None)
    assert jobs.prior_brand_risk(spark, sf001).count() == expected
