"""The brands of drugs that were reported by name only.

Most products are reported both with and without their product details. The brand that goes with a name where the
details are known also holds where they are missing. A longer name, such as one with a strength behind it, takes the
brand of the longest known name that it begins with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, CaseConfig
from vigil.functions.arrays import first_element
from vigil.functions.text import normal_code, normal_term


def product_name(c: Column) -> Column:
    """A reported product name without trade marks, in normal form; null when nothing is left."""
    name = normal_term(F.regexp_replace(c, "®", ""))
    return F.when(name != "", name)


def named_drugs(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(id, name, brand)`` of every drug element reported under a name; ``brand`` may be null."""
    drugs = F.col(f"{cfg.patient_col}.{cfg.drug_list}")
    names, brands = drugs.getField("medicinalproduct"), drugs.getField(cfg.product_col).getField("brand_name")
    listed = F.zip_with(names, brands, lambda name, of_drug: F.struct(name.alias("name"), first_element(of_drug).alias("brand")))
    rows = reports.select(cfg.id_col, F.inline(listed))
    names = rows.select(cfg.id_col, product_name(F.col("name")).alias("name"), normal_code("brand").alias("brand"))
    return names.where(F.col("name").isNotNull())


def missing_drug_brands(drugs: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(name, cases, missing, matched_name, brand, support)`` per name of ``drugs(id, name, brand)``.

    ``missing`` counts the cases that list the name without a brand. ``brand`` is the one that most cases list under exactly
    ``matched_name``, the first in byte order among equals, and ``support`` the number of these cases.
    """
    per_case = drugs.groupBy("name", cfg.id_col).agg(F.max(F.col("brand").isNull().cast("long")).alias("_missing"))
    names = per_case.groupBy("name").agg(F.count(F.lit(1)).alias("cases"), F.sum("_missing").alias("missing"))
    listed = drugs.where(F.col("brand").isNotNull()).groupBy("name", "brand", cfg.id_col).agg(F.lit(1).alias("_one"))
    brands = listed.groupBy("name", "brand").agg(F.count(F.lit(1)).alias("support"))
    own = brands.groupBy(F.col("name").alias("matched_name")).agg(F.min(F.struct((-F.col("support")).alias("order"), "brand", "support")).alias("_own"))

    words = F.split("name", " ")
    begins = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    matched = names.select("name", F.explode(begins).alias("matched_name")).join(own, on="matched_name")
    longest = matched.groupBy("name").agg(F.max_by(F.struct("matched_name", "_own.brand", "_own.support"), F.length("matched_name")).alias("_match"))
    return names.join(longest, on="name", how="left").select(
        "name", "cases", "missing", "_match.matched_name", "_match.brand", F.coalesce("_match.support", F.lit(0)).cast("long").alias("support")
    )


def fill_brands(drugs: DataFrame, names: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The drugs table with missing brands taken from ``names``, the result of ``missing_drug_brands``; keys stay as they are."""
    known = names.where((F.col("missing") > 0) & F.col("brand").isNotNull()).select(F.col("name").alias("_name"), F.col("brand").alias("_brand"))
    brand = F.when(normal_code(cfg.drug_order_col).isNull(), F.coalesce("_brand", cfg.drug_order_col)).otherwise(F.col(cfg.drug_order_col))
    joined = drugs.join(known, product_name(F.col("medicinalproduct")) == F.col("_name"), "left")
    return joined.withColumn(cfg.drug_order_col, brand).drop("_name", "_brand")
