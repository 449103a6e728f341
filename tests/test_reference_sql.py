"""Jobs against independent DuckDB SQL over the same Parquet tables."""

import pytest

from compare import diff, duck_rows
from vigil.plans import jobs
from vigil.plans.reference_sql import reference_sql

SQL = reference_sql()

# In the odd tables some cases have several rows tied on version, arrival and
# file id that still differ, so which one is current is not determined there.
CURRENT_ROW_JOBS = {
    "latest_report_versions", "death_rate_by_country", "age_in_years_profile", "polypharmacy_distribution",
    "drug_reaction_signals", "pre_treatment_features", "top_reactions_per_drug", "reaction_cooccurrence",
    "prior_brand_risk", "possible_duplicate_cases",
}


def _check(spark, root, name):
    result = getattr(jobs, name)(spark, root)
    rows = result.collect()
    cols, expected = duck_rows(root, SQL[name])
    assert result.columns == cols
    only_spark, only_duck = diff(rows, expected)
    assert not only_spark and not only_duck, (only_spark, only_duck)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(set(SQL) - CURRENT_ROW_JOBS))
def test_matches_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
