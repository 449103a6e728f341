"""Physical plans: no Python evaluation, anti joins, pushed filters, scans independent of feature count."""

from vigil.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan(spark, sf001):
    plan = _plan(jobs.patient_profile(spark, sf001))
    assert "LeftAnti" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sweep_scans_do_not_grow_with_features(spark, sf001):
    data = jobs.CaseData(spark, sf001)
    features = data.profiler.features()
    for entity in ("patients", "drugs"):
        many = _plan(data.profiler.long(entity, features[entity]))
        one = _plan(data.profiler.long(entity, features[entity][:1]))
        assert len(features[entity]) > 10
        assert many.count("FileScan parquet") == one.count("FileScan parquet")
        assert "EvalPython" not in many


def test_year_scan_pushes_file_filter(spark, sf001):
    df = jobs.year_scan(spark, sf001, 2016)
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "In(file_id" in pushed or "EqualTo(file_id" in pushed
    assert df.count() > 0


def test_counting_per_report_moves_no_multiplied_rows(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profiler = jobs.CaseData(spark, sf001).profiler
        plan = _plan(profiler.long("patients", profiler.features()["patients"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Patients and bad ids by report id, then the counts by value.
    assert plan.count("Exchange hashpartitioning") == 3


def test_drugs_are_not_moved_once_for_each_feature(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profiler = jobs.CaseData(spark, sf001).profiler
        plan = _plan(profiler.long("drugs", profiler.features()["drugs"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Drugs, patients and bad ids by report id, then the counts by value.
    assert plan.count("Exchange hashpartitioning") == 4


def test_plain_projections_of_drugs_move_no_rows(spark, sf001):
    for job in (jobs.array_length, jobs.first_element_job, jobs.unknown_to_null_job, jobs.flatten_nested, jobs.drop_optional, jobs.cardinality_filter_job):
        assert "Exchange" not in _plan(job(spark, sf001))
