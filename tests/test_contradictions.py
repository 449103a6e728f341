"""Contradictory cases on made-up reports, and as the table of cases that profiles leave out."""

from vigil.operators.contradictions import case_contradictions
from vigil.operators.profiles import Profiler
from vigil.plans import jobs
from vigil.plans.case_tables import UnrankedTables
from vigil.sources.tables import read_reports

SCHEMA = """safetyreportid string, seriousnessdeath string, patient struct<patientdeath: struct<patientdeathdate: string>,
    drug: array<struct<drugstartdate: string, drugenddate: string, product: struct<route: array<string>, manufacturer_name: array<string>, product_type: array<string>>>>>"""


def test_each_reason_and_odd_dates(spark):
    """Made-up reports: one per reason, and dates that name no day."""

    def drug(start=None, end=None, routes=1):
        return (start, end, (["r"] * routes, None, None))

    rows = [
        ("a", None, (None, [drug("20200102", "20200101"), drug("20200102", "20200101"), drug(routes=2)])),
        ("a", None, (None, [drug(routes=2)])),
        ("b", "1", (("20200101",), [drug("20200102", "20200103")])),
        ("c", None, (("202001",), [drug("20200102", "202001")])),
        ("d", "1", (("20200230",), [drug("20200302", "20200230"), None])),
        ("e", None, None), ("f", "2", (("",), None)), ("g", None, ((None,), [])),
    ]
    found = {(r.safetyreportid, r.reason, r.rows) for r in case_contradictions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {("a", "drug_dates", 1), ("a", "route", 2), ("b", "drug_after_death", 1), ("c", "death_flag", 1), ("f", "death_flag", 1)}


def test_profiles_can_leave_contradictory_cases_out(spark, sf001):
    tables = UnrankedTables(read_reports(spark, sf001))
    found = jobs.case_contradictions(spark, sf001)
    bad = {r.safetyreportid for r in tables.badcases.collect()}
    assert {r.safetyreportid for r in found.where("reason in ('route', 'manufacturer_name', 'product_type')").collect()} == bad
    profile = Profiler({"patients": tables.patients, "badcases": found}).profile("patients", "occurcountry").collect()
    cases = {r.safetyreportid for r in tables.patients.select("safetyreportid").collect()} - {r.safetyreportid for r in found.collect()}
    assert sum(r.cases for r in profile) >= len(cases) > 0
