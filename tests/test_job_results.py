"""Jobs whose results are stated more simply in Python than in SQL."""

import json

import pytest

from compare import row_counter
from vigil.config import DEFAULT_CONFIG, ENTITIES
from vigil.plans import jobs


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _results(body):
    """The results of a complete document, else None."""
    try:
        document = json.loads((body or "").lstrip("\ufeff \t\r\n"))
    except ValueError:
        return None
    return document.get("results") if isinstance(document, dict) and isinstance(document.get("results"), list) else None


def test_raw_documents_are_split_or_rejected(spark, root):
    raw = spark.read.parquet(f"{root}/raw_exports.parquet").collect()
    elements, rejected = [], []
    for row in raw:
        found = _results(row.body)
        if found is None:
            begins = (row.body or "").lstrip("\ufeff \t\r\n").startswith("{")
            rejected.append((row.file_id, row.file_path, "incomplete" if begins else "not_json", len((row.body or "").encode())))
        else:
            ids = [e.get("safetyreportid") if isinstance(e, dict) else None for e in found]
            elements += [(row.file_id, place, None if i is None else str(i)) for place, i in enumerate(ids)]
    assert row_counter(jobs.explode_reports(spark, root).collect()) == row_counter(elements)
    assert row_counter(jobs.malformed_documents(spark, root).collect()) == row_counter(rejected)


def test_catalogue_and_narrowed_patients(spark, root):
    tables = jobs.CaseData(spark, root).tables
    expected = {(e, c) for e in ENTITIES for c in tables[e].columns if c not in DEFAULT_CONFIG.exclusions(e)}
    catalogue = [tuple(r) for r in jobs.feature_catalog(spark, root).collect()]
    assert len(catalogue) == len(expected) and set(catalogue) == expected
    narrow = jobs.patient_features(spark, root)
    assert narrow.columns == ["safetyreportid", *(c for c in tables.patients.columns if ("patients", c) in expected)]
    assert row_counter(narrow.collect()) == row_counter(tables.patients.select(narrow.columns).collect())


def test_null_counts(spark, root):
    expected = []
    for name, table in jobs.CaseData(spark, root).tables.as_dict().items():
        rows = table.collect()
        expected += [(name, c, len(rows), sum(r[k] is None for r in rows)) for k, c in enumerate(table.columns)]
    assert row_counter(jobs.column_null_rates(spark, root).collect()) == row_counter(expected)


def test_stored_profiles_equal_computed_ones(spark, sf001):
    assert row_counter(jobs.profile_build(spark, sf001).collect()) == row_counter(jobs.all_profiles(spark, sf001).collect())


def test_drivers_are_ranked_by_importance(spark, sf001):
    rows = sorted(jobs.death_risk_drivers(spark, sf001).collect(), key=lambda r: r.rank)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len({r.feature for r in rows}) == len(rows)
    assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))
    assert all(abs(r.importance - abs(r.coefficient) * (r.share * (1 - r.share)) ** 0.5) < 1e-9 for r in rows)


def test_profiles_count_no_ranks(spark, sf001):
    plan = jobs.drug_profile(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.count("Join") == 2
