"""Column functions and small operators on rows built here, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from vigil.functions.arrays import first_element, list_length
from vigil.functions.dates import date_outcome, parse_report_date
from vigil.functions.keys import child_key
from vigil.functions.text import normal_code, normal_term, unknown_to_null
from vigil.operators.cleaning import cardinality_filter, number_in_group, rank_in_group
from vigil.operators.nested import flatten_nested


def test_parse_report_date(spark):
    rows = [("20200315",), ("202003",), ("2020",), ("20200230",), ("202013",), ("2020031",), ("2020-03-15",), ("",), (" 20200315",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_report_date("t")).collect()]
    assert got == [dt.date(2020, 3, 15), dt.date(2020, 3, 1)] + [None] * 8
    outcomes = [r[0] for r in df.select(date_outcome("t")).collect()]
    assert outcomes == ["full", "month"] + ["invalid"] * 7 + ["missing"]


def test_lists(spark):
    df = spark.createDataFrame([([],), (None,), ([None, "b"],), (["a", "a", None],)], "l array<string>")
    got = df.select(first_element("l").alias("f"), list_length("l").alias("n")).collect()
    assert [(r.f, r.n) for r in got] == [(None, 0), (None, None), (None, 2), ("a", 3)]


def test_unknown_to_null_and_keys(spark):
    df = spark.createDataFrame([("UNKNOWN", "1"), ("TRUNK PAIN", None), ("unknown", "2"), (None, "3")], "t string, id string")
    got = df.select(unknown_to_null("t").alias("u"), child_key("id", F.lit(3)).alias("k")).collect()
    assert [r.u for r in got] == [None, None, "unknown", None]
    assert [r.k for r in got] == ["1-3", None, "2-3", "3-3"]


def test_text_normal_forms(spark):
    # Made-up terms with mixed case, no-break spaces and tabs.
    df = spark.createDataFrame([("  Nausea  ",), ("NAUSEA",), ("na\tusea  x",), (" us ",), ("",), (None,)], "t string")
    got = df.select(normal_term("t").alias("n"), normal_code("t").alias("c")).collect()
    assert [r.n for r in got] == ["nausea", "nausea", "na usea x", "us", "", None]
    assert [r.c for r in got] == ["NAUSEA", "NAUSEA", "NA\tUSEA  X", "US", None, None]


def test_flatten_names_and_lists(spark):
    df = spark.createDataFrame(
        [({"x": 1}, {"x": 2}, [{"y": 1}, {"y": 2}]), (None, {"x": 3}, None)],
        "a struct<x:int>, b struct<x:int>, c array<struct<y:int>>",
    )
    flat = flatten_nested(df)
    assert flat.columns == ["a_x", "b_x", "y"]
    assert [tuple(r) for r in flat.collect()] == [(1, 2, [1, 2]), (None, 3, None)]


def test_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([("r", "b"), ("r", None), ("r", "a"), ("r", None), ("r", "a"), ("s", "z")], "id string, v string")
    got = sorted((r.v or "", r["index"]) for r in rank_in_group(df, "id", "v").where("id = 'r'").collect())
    assert got == [("", 1), ("", 1), ("a", 3), ("a", 3), ("b", 5)]


def test_number_in_group_gapless(spark):
    df = spark.createDataFrame([("r", "a", 2), ("r", "a", 2), ("r", None, 9), ("r", "b", 1)], "id string, v string, f int")
    got = sorted((r.v or "", r.f, r["index"]) for r in number_in_group(df, "id", ["v", "f"]).collect())
    assert [g[2] for g in got] == [1, 2, 3, 4]
    assert got[0] == ("", 9, 1) and got[3] == ("b", 1, 4)


def test_numbers_in_one_large_group_have_no_gaps(spark):
    rows = spark.range(20_000).selectExpr("'r' as id", "concat('b', id % 3) as v", "id % 40 as f", "cast(id div 40 as int) as p")
    numbered = number_in_group(rows, "id", ["v", "f", "p"]).orderBy("index").collect()
    assert [r["index"] for r in numbered] == list(range(1, 20_001))
    assert [(r.v, r.f, r.p) for r in numbered] == sorted((r.v, r.f, r.p) for r in numbered)


def test_cardinality_filter(spark):
    rows = [(["a"], None, None), (["a", "b"], None, None), (None, ["1"] * 4, None), (None, ["1"] * 5, None),
            (None, None, ["p"] * 4), (None, None, ["p", "p", None, "p", "p"]), (None, None, None)]
    df = spark.createDataFrame(rows, "route array<string>, manufacturer_name array<string>, product_type array<string>")
    assert cardinality_filter(df).count() == 3
