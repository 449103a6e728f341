"""Damaged documents, batch reruns and the columns that plans read."""

import re

import pytest
from pyspark.sql import functions as F
from vigil.operators.cleaning import report_has_contradiction
from vigil.plans import jobs

#: Deliberately damaged bodies, made up for the test; only the first is complete.
BODIES = ['{"results":[{"safetyreportid":"1"}]}', '{"results":[]} junk', '{"results":[]}{"results":[]}', '{"results":[]}}', "", '{"results":[{"a"', "<html>"]


def test_contradictions_read_only_their_lists(spark, sf001):
    reports = spark.read.parquet(f"{sf001}/safety_reports.parquet")
    for frame in (jobs.bad_cases_table(spark, sf001), reports.where(report_has_contradiction(F.col("patient.drug"))).select("safetyreportid")):
        read = " ".join(re.findall(r"ReadSchema: (.*)", frame._jdf.queryExecution().executedPlan().toString()))
        assert "route" in read or "..." in read
        assert "drugdosagetext" not in read and "brand_name" not in read
