"""Death-rate outliers against plain counters, the catalog of raw fields, and filled-in brands."""

import json
import math

from pyspark.sql import functions as F

from vigil.operators import brand_names
from vigil.plans import jobs
from vigil.plans.case_tables import UnrankedTables
from vigil.plans.context import CaseData
from vigil.sources import field_catalog
from vigil.sources.tables import read_reports


def test_no_outliers_without_deaths(spark, sf001):
    reports = read_reports(spark, sf001).withColumn("seriousnessdeath", F.lit(None).cast("string"))
    assert jobs.outliers.death_rate_outliers(UnrankedTables(reports), 1, 0.0).count() == 0
    assert jobs.outliers.death_rate_outliers(UnrankedTables(reports.limit(0)), 1, 0.0).count() == 0


def test_fields_of_raw_documents(spark):
    # Made-up reports: a list given as one object, an unknown field, nulls, a very long number and broken text.
    reports = [
        {"id": "1", "drug": [{"name": "a"}, {"name": None}, None], "new": {"Deep": [[True]]}},
        {"id": 10**5000, "drug": {"name": "a"}}, {"id": "1"}, {},
    ]
    texts = [str(r) for r in ("{broken", "text", "[1]", None)]
    with_numbers = [json.dumps(r) if r.get("id") != 10**5000 else '{"id": 1' + "0" * 5000 + ', "drug": {"name": "a"}}' for r in reports]
    elements = spark.createDataFrame([(t,) for t in with_numbers + texts + [None]], "element string")
    schema = spark.createDataFrame([], "id string, drug array<struct<name: string>>").schema
    found = {tuple(r[:2]): tuple(r[2:]) for r in field_catalog.field_catalog(elements, schema).collect()}
    assert found == {
        ("id", "text"): (2, 2, True), ("id", "number"): (1, 1, False), ("drug", "list"): (1, 1, True), ("drug", "object"): (1, 1, False),
        ("drug[]", "object"): (2, 1, True), ("drug[]", "null"): (1, 1, True), ("drug[].name", "text"): (1, 1, True), ("drug[].name", "null"): (1, 1, True),
        ("drug.name", "text"): (1, 1, False), ("new", "object"): (1, 1, False), ("new.Deep", "list"): (1, 1, False),
        ("new.Deep[]", "list"): (1, 1, False), ("new.Deep[][]", "boolean"): (1, 1, False),
    }


def test_catalog_covers_every_accepted_element(spark, sf001):
    found = {(r.path, r.json_type): r for r in jobs.raw_field_catalog(spark, sf001).collect()}
    elements = jobs.documents.document_elements(jobs.documents.split_documents(CaseData(spark, sf001).raw_exports)).count()
    assert found["patient", "object"].reports == elements and found["patient", "object"].in_schema
    assert not found["patient.drug", "object"].in_schema and found["patient.drug", "list"].in_schema


def test_missing_brands_are_filled_in(spark, sf001):
    names = jobs.missing_drug_brands(spark, sf001)
    drugs = CaseData(spark, sf001).tables.drugs
    filled = brand_names.fill_brands(drugs, names)
    assert filled.columns == drugs.columns and filled.count() == drugs.count()
    kept = filled.where("brand_name is not null").count()
    assert kept > drugs.where("brand_name is not null").count()
    known = {r.name for r in names.where("brand is not null").collect()}
    left = filled.where("trim(brand_name) = '' or brand_name is null").select(brand_names.product_name(F.col("medicinalproduct")).alias("n")).distinct()
    assert not known & {r.n for r in left.collect()}
