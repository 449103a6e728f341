"""Queries without SQL, checked against brute force or held-out accuracy."""

from collections import Counter, defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vigil.operators.components import connected_components
from vigil.plans import jobs
from vigil.sources.tables import read_reports


def test_approx_distinct_within_bounds(spark, sf001):
    est = {r.value: r.cases_estimate for r in jobs.approx_distinct_cases(spark, sf001).collect()}
    exact = {r.occurcountry: r.n for r in read_reports(spark, sf001).groupBy("occurcountry").agg(F.count_distinct("safetyreportid").alias("n")).collect()}
    nulls = read_reports(spark, sf001).where("occurcountry is null").select("safetyreportid").distinct().count()
    exact[None] = nulls
    assert set(est) == {k for k, v in exact.items() if v > 0}
    for value, n in exact.items():
        if n:
            assert abs(est[value] - n) <= (2 if n < 40 else 0.05 * n), (value, est[value], n)


def test_age_quantiles_rank_error(spark, sf001):
    cases = jobs._current(spark, sf001, {"country": jobs.signals.country_code(jobs.CFG), "age_years": jobs.signals.onset_age_years(jobs.CFG)})
    ages = defaultdict(list)
    for r in cases.where("age_years is not null").collect():
        ages[r.country].append(r.age_years)
    for r in jobs.approx_age_quantiles(spark, sf001).collect():
        values = sorted(ages[r.country])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n) + 1


def test_heavy_hitters_exact(spark, sf001):
    got = {r.brand: r.count_estimate for r in jobs.heavy_hitter_brands(spark, sf001).collect()}
    drugs = jobs.flat_drugs(read_reports(spark, sf001), jobs.CFG)
    brands = Counter(r.b for r in drugs.select(jobs.normal_code(jobs.first_element("brand_name")).alias("b")).collect())
    total = sum(brands.values())
    assert set(got) == {b for b, n in brands.items() if b is not None and n >= 0.01 * total}
    assert all(abs(got[b] - brands[b]) <= 0.005 * total for b in got)


def test_duplicate_groups_brute_force(spark, sf001):
    rows = read_reports(spark, sf001).select("safetyreportid", "companynumb", F.col("reportduplicate.duplicatenumb").alias("d")).collect()
    holders = defaultdict(set)
    for r in rows:
        if r.companynumb is not None:
            holders[r.companynumb].add(r.safetyreportid)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    linked = set()
    for r in rows:
        for b in holders.get(r.d, ()) if r.d is not None else ():
            if b != r.safetyreportid:
                linked |= {b, r.safetyreportid}
                parent[find(b)] = find(r.safetyreportid)
    groups = defaultdict(set)
    for x in linked:
        groups[find(x)].add(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.safetyreportid: (r.group_id, r.group_size) for r in jobs.duplicate_case_groups(spark, sf001).collect()}
    assert got == expected


def test_mutual_information_brute_force(spark, sf001):
    import math

    got = {r.feature: (r.distinct_values, r.mutual_information) for r in jobs.feature_death_information(spark, sf001).collect()}
    data = jobs.CaseData(spark, sf001)
    current = jobs.current_cases(data.reports_with_arrival, jobs.CFG).drop("arrived_at", "data_year")
    patients = jobs.patients_table_of(current, jobs.CFG)
    rows = patients.select("occurcountry", "patientsex", F.coalesce(F.col("seriousnessdeath") == "1", F.lit(False)).alias("y")).collect()
    n = len(rows)
    for feature in ("occurcountry", "patientsex"):
        joint = Counter((getattr(r, feature), r.y) for r in rows)
        pv = Counter(getattr(r, feature) for r in rows)
        py = Counter(r.y for r in rows)
        mi = sum(c / n * math.log2(c * n / (pv[v] * py[y])) for (v, y), c in joint.items())
        assert got[feature][0] == len(pv)
        assert abs(got[feature][1] - mi) < 1e-9


def test_death_model_holdout_auc(spark, sf001):
    scores = jobs.death_risk_model(spark, sf001)
    labels = jobs.CaseData(spark, sf001).current.select("safetyreportid", F.coalesce(F.col("seriousnessdeath") == "1", F.lit(False)).cast("double").alias("label"))
    held = scores.where("in_holdout").join(labels, "safetyreportid")
    auc = BinaryClassificationEvaluator(rawPredictionCol="death_probability", labelCol="label").evaluate(held)
    assert auc >= 0.65
    assert scores.where("death_probability < 0 or death_probability > 1").count() == 0
    assert scores.count() == jobs.CaseData(spark, sf001).current.count()


def test_components_join_a_long_chain_and_keep_others_apart(spark, scratch):
    chain = spark.range(5000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    others = spark.createDataFrame([(9000, 9001), (9002, 9001), (9100, 9100), (None, 9200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.unionByName(others), scratch).collect()}
    assert all(found[k] == 0 for k in range(5001))
    assert {k: v for k, v in found.items() if k > 5000} == {9000: 9000, 9001: 9000, 9002: 9000, 9100: 9100}
