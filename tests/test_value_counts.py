"""Profiles of many features: counted by column, also where a case's rows reach over several batches."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from vigil.operators.profiles import Profiler
from vigil.operators.value_counts import count_values

ROWS = [(None if i % 41 == 0 else str(i * i % 23), None if i % 7 == 0 else "abc"[i % 3], str(i % 11), i % 5 == 0) for i in range(400)]


def _expected(died):
    cases, deaths = defaultdict(set), defaultdict(set)
    for case, *values, dead in ROWS:
        for key in zip("xy", values):
            cases[key].add(case)
            deaths[key] |= {case} if dead else set()
    rows = Counter(key for _, *values, dead in ROWS if dead for key in zip("xy", values))
    return {(*key, len(ids), len(deaths[key]) if died else rows[key]) for key, ids in cases.items()}


def test_cases_that_reach_over_batches_count_once(spark):
    rows = spark.createDataFrame(ROWS, "id string, x string, y string, dead boolean")
    values, flag = {"x": F.col("x"), "y": F.col("y")}, F.col("dead").cast("int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert {tuple(r) for r in count_values(rows, "id", values, flag, rows_at_once=5).collect()} == _expected(True)
        assert {tuple(r) for r in count_values(rows, "id", values, flag, flag, rows_at_once=5).collect()} == _expected(False)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def _profiles(spark):
    patients = spark.createDataFrame([("1", "US", "1"), ("1", "US", None), ("2", None, None), ("3", "FR", "1"), ("4", "FR", None)], "safetyreportid string, occurcountry string, seriousnessdeath string")
    children = [spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "B"), ("3", None), ("9", "A")], f"safetyreportid string, {name} string") for name in ("brand_name", "reactionmeddrapt")]
    return Profiler({"patients": patients, "drugs": children[0], "reactions": children[1], "badcases": patients.where("safetyreportid = '4'")}).all_profiles()
