"""Case-level analytics over current, non-contradictory cases.

Every measure starts from one row per case (its current version) carrying
only the values it needs, such as the set of normalised brands and the set
of normalised reaction terms, so no step joins report rows to each other.
Pair counts emit, per case, the pairs of its own two small sets; partial
aggregation then combines equal pairs on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, CaseConfig
from vigil.functions.arrays import first_element
from vigil.functions.numeric import age_band, age_in_years
from vigil.functions.text import normal_code, normal_term


def death_flag(cfg: CaseConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.col(cfg.outcome_col) == F.lit(cfg.death_value), F.lit(False)).cast("int")


def brand_set(cfg: CaseConfig = DEFAULT_CONFIG) -> Column:
    """Distinct trimmed, upper-cased first brand names of a report's drugs (null and empty skipped)."""
    names = F.col(f"{cfg.patient_col}.{cfg.drug_list}.{cfg.product_col}.brand_name")
    brands = F.transform(names, lambda of_drug: normal_code(first_element(of_drug)))
    return F.array_distinct(F.filter(F.coalesce(brands, F.array()), lambda b: b.isNotNull()))


def term_set(cfg: CaseConfig = DEFAULT_CONFIG) -> Column:
    """Distinct normalised reaction terms of a report (null skipped)."""
    terms = F.transform(F.col(f"{cfg.patient_col}.{cfg.reaction_list}.{cfg.reaction_order_col}"), normal_term)
    return F.array_distinct(F.filter(F.coalesce(terms, F.array()), lambda t: t.isNotNull()))


def country_code(cfg: CaseConfig = DEFAULT_CONFIG) -> Column:
    return normal_code(F.col("occurcountry"))


def onset_age_years(cfg: CaseConfig = DEFAULT_CONFIG) -> Column:
    patient = F.col(cfg.patient_col)
    return age_in_years(patient.getField("patientonsetage"), patient.getField("patientonsetageunit"))


def death_rate_by_country(cases: DataFrame) -> DataFrame:
    """``cases(country, died)`` -> cases, deaths and death rate per country."""
    grouped = cases.groupBy("country").agg(F.count(F.lit(1)).alias("cases"), F.sum("died").cast("long").alias("deaths"))
    return grouped.withColumn("death_rate", F.col("deaths") / F.col("cases"))


def age_band_profile(cases: DataFrame) -> DataFrame:
    """``cases(age_years, died)`` -> cases and deaths per ten-year band (null band for unknown ages)."""
    banded = cases.select(age_band(F.col("age_years")).alias("age_band"), "died")
    return banded.groupBy("age_band").agg(F.count(F.lit(1)).alias("cases"), F.sum("died").cast("long").alias("deaths"))


def polypharmacy_distribution(cases: DataFrame) -> DataFrame:
    """``cases(drug_count, died)`` -> reports and deaths per number of drugs."""
    return cases.groupBy("drug_count").agg(F.count(F.lit(1)).alias("reports"), F.sum("died").cast("long").alias("deaths"))


def pair_counts(cases: DataFrame, left: str, right: str, left_name: str, right_name: str) -> DataFrame:
    """Cases listing each (left item, right item) pair, from per-case item sets."""
    pairs = cases.select(F.explode(left).alias(left_name), right).select(left_name, F.explode(right).alias(right_name))
    return pairs.groupBy(left_name, right_name).agg(F.count(F.lit(1)).alias("cases"))


def item_counts(cases: DataFrame, items: str, name: str) -> DataFrame:
    return cases.select(F.explode(items).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("cases"))


def drug_reaction_signals(cases: DataFrame, total_cases: int, min_cases: int = 3) -> DataFrame:
    """Proportional reporting ratio and reporting odds ratio per (brand, term) pair.

    ``cases(brands, terms)`` holds one row per case with its two sets;
    ``total_cases`` is the number of such rows. For pairs reported in at
    least ``min_cases`` cases: a = with both, b = brand without the term,
    c = term without the brand, d = neither.
    """
    a = pair_counts(cases, "brands", "terms", "brand", "term").where(F.col("cases") >= min_cases)
    brand_n = item_counts(cases, "brands", "brand").withColumnRenamed("cases", "_brand_cases")
    term_n = item_counts(cases, "terms", "term").withColumnRenamed("cases", "_term_cases")
    joined = a.join(brand_n, on="brand", how="inner").join(term_n, on="term", how="inner")
    a_, b_, c_ = F.col("cases"), F.col("_brand_cases") - F.col("cases"), F.col("_term_cases") - F.col("cases")
    d_ = F.lit(total_cases) - a_ - b_ - c_
    counts = joined.select(
        "brand", "term", a_.alias("a"), b_.alias("b"), c_.alias("c"), d_.cast("long").alias("d")
    )
    return with_ratios(counts)


def with_ratios(counts: DataFrame) -> DataFrame:
    """``counts`` with ``prr`` and ``ror`` from its columns ``a``, ``b``, ``c`` and ``d``; null where a ratio is not defined."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    prr = F.when(F.col("c") != 0, (a / (a + b)) / (c / (c + d)))
    ror = F.when((F.col("b") != 0) & (F.col("c") != 0), (a * d) / (b * c))
    return counts.select("*", prr.alias("prr"), ror.alias("ror"))


def signal_trend(cases: DataFrame, min_cases: int = 3) -> DataFrame:
    """The ratios of ``drug_reaction_signals`` for each ``data_year`` apart.

    ``cases(data_year, brands, terms)`` holds one row per case and year. All totals are counted per year and joined
    to the pairs, of which few are left by then.
    """
    year = "data_year"
    brands, terms = cases.select(year, F.explode("brands").alias("brand"), "terms"), cases.select(year, F.explode("terms").alias("term"))
    pairs = brands.select(year, "brand", F.explode("terms").alias("term")).groupBy(year, "brand", "term").agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= min_cases)
    of_brand, of_term, of_year = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)) for rows, keys, name in (
        (brands, (year, "brand"), "_brand"), (terms, (year, "term"), "_term"), (cases, (year,), "_all"),
    ))
    joined = pairs.join(of_brand, on=[year, "brand"]).join(of_term, on=[year, "term"]).join(of_year, on=year)
    b, c = F.col("_brand") - F.col("a"), F.col("_term") - F.col("a")
    return with_ratios(joined.select(year, "brand", "term", "a", b.alias("b"), c.alias("c"), (F.col("_all") - F.col("a") - b - c).alias("d")))


def drug_pair_death_risk(cases: DataFrame, min_cases: int = 5) -> DataFrame:
    """Death rate of cases that list two brands together, beside the rates of cases that list only one of the two.

    ``cases(brands, died)`` holds one row per case; pairs listed in fewer than ``min_cases`` cases are left out. A rate without cases is null.
    """
    cases_deaths = (F.count(F.lit(1)).alias("cases"), F.sum("died").cast("long").alias("deaths"))
    firsts = cases.select(F.explode("brands").alias("brand_a"), "brands", "died")
    pairs = firsts.select("brand_a", F.explode(F.filter("brands", lambda b: b > F.col("brand_a"))).alias("brand_b"), "died")
    counted = pairs.groupBy("brand_a", "brand_b").agg(*cases_deaths).where(F.col("cases") >= min_cases)
    single = firsts.groupBy("brand_a").agg(*cases_deaths)
    for side in ("a", "b"):
        counted = counted.join(single.toDF(f"brand_{side}", f"_cases_{side}", f"_deaths_{side}"), on=f"brand_{side}")

    def alone(side: str) -> Column:
        others = F.col(f"_cases_{side}") - F.col("cases")
        return F.when(others > 0, (F.col(f"_deaths_{side}") - F.col("deaths")) / others).alias(f"rate_{side}")

    return counted.select("brand_a", "brand_b", "cases", "deaths", (F.col("deaths") / F.col("cases")).alias("death_rate"), alone("a"), alone("b"))


def top_reactions_per_drug(cases: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` terms reported with each brand in the most cases (ties by term).

    The rank filter over a window lets Spark apply a per-partition group
    limit before the shuffle, so only ``k`` candidates per brand and task move.
    """
    pairs = pair_counts(cases, "brands", "terms", "brand", "term")
    w = Window.partitionBy("brand").orderBy(F.col("cases").desc(), F.col("term").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("brand", F.col("rank").cast("int"), "term", "cases")


def reaction_cooccurrence(cases: DataFrame, min_cases: int = 5) -> DataFrame:
    """Pairs of different terms reported together, ``term_a < term_b``, in at least ``min_cases`` cases."""
    firsts = cases.select(F.explode("terms").alias("term_a"), "terms")
    pairs = firsts.select("term_a", F.explode(F.filter("terms", lambda t: t > F.col("term_a"))).alias("term_b"))
    counted = pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("cases"))
    return counted.where(F.col("cases") >= min_cases)


def mutual_information(long: DataFrame) -> DataFrame:
    """Mutual information (bits) between each feature and the death flag.

    ``long(feature, value, died)`` holds one row per case and feature. Counts
    are reduced per (feature, value) first; feature totals are joined back
    on the feature name.
    """
    per_value = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("died").cast("long").alias("_n1")
    )
    totals = per_value.groupBy("feature").agg(
        F.sum("_n").alias("_cases_all"), F.sum("_n1").alias("_deaths_all"), F.count(F.lit(1)).alias("distinct_values")
    )
    joined = per_value.join(totals, on="feature", how="inner")
    n, n1, N, N1 = (F.col(c).cast("double") for c in ("_n", "_n1", "_cases_all", "_deaths_all"))
    n0, N0 = n - n1, N - N1

    def term(nvy, ny):
        return F.when(nvy > 0, (nvy / N) * F.log2((nvy * N) / (n * ny))).otherwise(F.lit(0.0))

    contrib = joined.select("feature", "distinct_values", (term(n1, N1) + term(n0, N0)).alias("_mi"))
    return contrib.groupBy("feature").agg(
        F.first("distinct_values").cast("long").alias("distinct_values"), F.sum("_mi").alias("mutual_information")
    )
