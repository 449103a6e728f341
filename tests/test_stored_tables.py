"""Tables kept between runs, in buckets, without superseded deliveries; alerts across micro-batches."""

from collections import Counter
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from vigil.operators.profiles import Profiler
from vigil.plans import jobs
from vigil.plans.case_tables import DealtTables, build_case_tables
from vigil.sources import store
from vigil.sources.tables import read_reports


def test_buckets_join_without_moving_rows(spark, sf001, scratch):
    tables = store.write_bucketed(build_case_tables(read_reports(spark, sf001)).as_dict(), scratch, "safetyreportid")
    assert all(table.rdd.getNumPartitions() > 1 for table in tables.values())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cases = Profiler(tables).outcomes
        plan = cases._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert cases.count() == jobs.exclude_bad_cases(spark, sf001).select("safetyreportid").distinct().count()


def test_rows_of_tables_in_buckets_move_once(spark, sf001):
    reports = read_reports(spark, sf001)
    dealt, whole = DealtTables(reports, 3).as_dict(), build_case_tables(reports).as_dict()
    for name, table in dealt.items():
        assert table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert table.columns == whole[name].columns and table.exceptAll(whole[name]).isEmpty() and table.count() == whole[name].count()


def test_merge_keeps_its_table_and_the_highest_version(spark, sf001, scratch):
    files = lambda: sorted((str(p), p.stat().st_mtime_ns) for p in Path(scratch, "current").glob("*.parquet"))
    first = Counter(map(tuple, jobs.quarterly_merge(spark, sf001, scratch).collect()))
    before = files()
    assert Counter(map(tuple, jobs.quarterly_merge(spark, sf001, scratch).collect())) == first and files() == before
    versions = {i: v for i, v, *_ in first}
    highest = read_reports(spark, sf001).groupBy("safetyreportid").agg(F.max(F.col("safetyreportversion").try_cast("int")).alias("v"))
    assert all((versions[r.safetyreportid] or 0) >= (r.v or 0) for r in highest.collect())


def test_dropped_deliveries_leave_the_tables(spark, sf001, scratch):
    dropped = {f for r in jobs.redelivery_dedupe(spark, sf001, scratch).collect() for f in r.dropped_file_ids}
    kept = {r.file_id for r in store.read_stored(spark, scratch, "patients").select("file_id").distinct().collect()}
    assert dropped and not dropped & kept
