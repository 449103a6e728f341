"""One job per question asked of the case data.

Each job takes a Spark session and a data folder holding the Parquet tables
(``safety_reports``, ``export_files``, ``raw_exports``) and returns a lazy
DataFrame. Jobs that store tables write below the session's checkpoint
folder (``spark.checkpoint.dir``), in a fresh folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG
from vigil.functions.arrays import first_element, list_length
from vigil.functions.dates import parse_report_date
from vigil.functions.keys import child_key
from vigil.functions.numeric import round_half_even, text_number
from vigil.functions.text import normal_code, unknown_to_null
from vigil.operators import brand_history, brand_names, cohorts, components, model, nested, outliers, profiles, quality, signals, similar_cases, sketches, summaries
from vigil.operators.cleaning import cardinality_filter, number_in_group, rank_in_group
from vigil.operators.contradictions import case_contradictions as contradictory_cases
from vigil.operators.profiles import attach_outcome as join_outcome
from vigil.operators.profiles import feature_catalog as catalog_frame
from vigil.operators.profiles import feature_values, value_text
from vigil.operators.versions import current_cases, current_values, pooled_sets, version_number
from vigil.operators.versions import death_flag_revisions as flag_revisions
from vigil.operators.versions import exact_duplicate_reports as identical_rows
from vigil.operators.versions import latest_report_versions as latest_versions
from vigil.plans.case_tables import UnrankedTables, flat_drugs, flat_reactions
from vigil.plans.case_tables import patients_table as patients_table_of
from vigil.plans import case_store, loads
from vigil.plans.context import CaseData
from vigil.sources import documents, field_catalog, store
from vigil.sources.tables import year_scan as scan_year

CFG = DEFAULT_CONFIG
ID = CFG.id_col


# --- the case tables -------------------------------------------------------


def patients_table(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per report row: every report and patient leaf, three parsed dates."""
    return CaseData(spark, root).tables.patients


def drugs_table(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned, keyed row per drug element, bad cases included."""
    return CaseData(spark, root).tables.drugs


def reactions_table(spark: SparkSession, root: str) -> DataFrame:
    """One keyed row per reaction element."""
    return CaseData(spark, root).tables.reactions


def bad_cases_table(spark: SparkSession, root: str) -> DataFrame:
    """The report id of every drug whose product lists contradict themselves (not deduplicated)."""
    return CaseData(spark, root).tables.badcases


# --- unnesting and cleaning steps ------------------------------------------


def promote_struct(spark: SparkSession, root: str) -> DataFrame:
    """Report fields, then the patient's fields (without its lists) as top-level columns."""
    reports = CaseData(spark, root).reports
    return nested.promote_struct(reports, CFG.patient_col, skip_fields=(CFG.drug_list, CFG.reaction_list))


def project_entity(spark: SparkSession, root: str) -> DataFrame:
    """The report's own fields: every top-level column but the patient branch."""
    return nested.project_entity(CaseData(spark, root).reports, drop=(CFG.patient_col,))


def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    """One row per drug element with every leaf as a column; product lists stay lists."""
    return flat_drugs(CaseData(spark, root).reports, CFG, spread=False)


def drop_optional(spark: SparkSession, root: str) -> DataFrame:
    """Flattened drug rows without the optional ``drugrecurrence`` column."""
    return nested.drop_optional(flat_drugs(CaseData(spark, root).reports, CFG, spread=False), CFG.optional_drug_col)


def explode_children(spark: SparkSession, root: str) -> DataFrame:
    """One row per reaction element with the report id, file id and list position."""
    reports = CaseData(spark, root).reports
    rows = nested.explode_children(reports, f"{CFG.patient_col}.{CFG.reaction_list}", keep=(ID, CFG.file_col), element="_r")
    return rows.select(ID, CFG.file_col, F.col("position").cast("int"), F.col("_r.reactionmeddrapt").alias("reactionmeddrapt"))


def rebalance_exploded(spark: SparkSession, root: str) -> DataFrame:
    """Drug elements spread evenly across partitions by report id after the explode."""
    reports = CaseData(spark, root).reports
    rows = nested.explode_children(reports, f"{CFG.patient_col}.{CFG.drug_list}", keep=(ID,), element="_d")
    rows = rows.select(ID, F.col("position").cast("int"), F.col("_d.medicinalproduct").alias("medicinalproduct"))
    return nested.rebalance_exploded(rows, ID)


def cardinality_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Drug elements whose route, manufacturer or product-type lists contradict themselves."""
    drugs = flat_drugs(CaseData(spark, root).reports, CFG, spread=False)
    bad = cardinality_filter(drugs, CFG.bad_case_minimums)
    return bad.select(
        ID,
        list_length("route").alias("route_count"),
        list_length("manufacturer_name").alias("manufacturer_count"),
        list_length("product_type").alias("product_type_count"),
    )


def array_length(spark: SparkSession, root: str) -> DataFrame:
    """Entry counts of the route, manufacturer, product-type and brand lists per drug."""
    drugs = flat_drugs(CaseData(spark, root).reports, CFG, spread=False)
    return drugs.select(
        ID,
        list_length("route").alias("route_count"),
        list_length("manufacturer_name").alias("manufacturer_count"),
        list_length("product_type").alias("product_type_count"),
        list_length("brand_name").alias("brand_count"),
    )


def first_element_job(spark: SparkSession, root: str) -> DataFrame:
    """Each of the 17 product lists of a drug replaced by its first element."""
    drugs = flat_drugs(CaseData(spark, root).reports, CFG, spread=False)
    return drugs.select(ID, *[first_element(c).alias(c) for c in CFG.product_lists])


def unknown_to_null_job(spark: SparkSession, root: str) -> DataFrame:
    """Drug indications with the ``UNK`` marker nulled, next to the original text."""
    drugs = flat_drugs(CaseData(spark, root).reports, CFG, spread=False)
    return drugs.select(
        ID,
        F.col(CFG.indication_col).alias("indication_text"),
        unknown_to_null(CFG.indication_col, CFG.unknown_marker).alias(CFG.indication_col),
    )


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """The three report dates parsed (yyyyMMdd or yyyyMM), anything else null."""
    reports = CaseData(spark, root).reports
    return reports.select(
        ID,
        CFG.file_col,
        F.col("receivedate").alias("receivedate_text"),
        parse_report_date("receivedate").alias("receivedate"),
        parse_report_date("receiptdate").alias("receiptdate"),
        parse_report_date("transmissiondate").alias("transmissiondate"),
    )


def child_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Each drug row's key: report id, a hyphen and its rank in the report."""
    drugs = CaseData(spark, root).tables.drugs
    return drugs.select(ID, "index", "drug_key")


def rank_in_report(spark: SparkSession, root: str) -> DataFrame:
    """Reactions ranked within their report id by term (ties share a rank)."""
    reactions = flat_reactions(CaseData(spark, root).reports, CFG)
    ranked = rank_in_group(reactions, ID, CFG.reaction_order_col, "index")
    return ranked.select(ID, CFG.reaction_order_col, "index")


def unique_drug_keys(spark: SparkSession, root: str) -> DataFrame:
    """Drugs numbered 1, 2, 3 ... within each report id, so drug keys never repeat."""
    drugs = flat_drugs(CaseData(spark, root).reports, CFG, source_cols=(CFG.file_col, "position"))
    drugs = drugs.select(ID, first_element("brand_name").alias("brand_name"), CFG.file_col, "position")
    numbered = number_in_group(drugs, ID, ["brand_name", CFG.file_col, "position"], "index")
    return numbered.select(ID, "brand_name", "index", child_key(F.col(ID), F.col("index")).alias("drug_key"))


def round_half_even_job(spark: SparkSession, root: str) -> DataFrame:
    """Reported patient weights rounded to whole kilograms, halves to even."""
    reports = CaseData(spark, root).reports
    weight = F.col(f"{CFG.patient_col}.patientweight")
    return reports.select(ID, CFG.file_col, weight.alias("weight_text"), round_half_even(text_number(weight)).alias("weight_kg"))


def year_scan(spark: SparkSession, root: str, year: int = 2016) -> DataFrame:
    """Report rows of one data year's files only (other years' files are skipped)."""
    data = CaseData(spark, root)
    return scan_year(data.reports, data.manifest, year).select(ID, CFG.file_col)


# --- joins and profiles ----------------------------------------------------


def attach_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Drug rows joined to every patient row of their report, with the death flag."""
    tables = CaseData(spark, root).tables
    joined = join_outcome(tables.drugs.select(ID, "drug_key", "brand_name"), tables.patients, CFG)
    return joined.select(ID, "drug_key", "brand_name", CFG.outcome_col)


def exclude_bad_cases(spark: SparkSession, root: str) -> DataFrame:
    """Patient rows of reports without any contradictory drug."""
    profiler = CaseData(spark, root).profiler
    return profiler.patients.select(ID, CFG.file_col, CFG.outcome_col, "occurcountry")


def feature_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The profiled features of each entity table."""
    return catalog_frame(spark, CaseData(spark, root).tables, CFG)


def patient_features(spark: SparkSession, root: str) -> DataFrame:
    """The patients table narrowed to the id and the profiled patient features."""
    data = CaseData(spark, root)
    features = data.profiler.features()["patients"]
    return data.tables.patients.select(ID, *features)


def patient_profile(spark: SparkSession, root: str, feature: str = "occurcountry") -> DataFrame:
    """Cases and deaths (distinct reports) per value of a patient feature, bad cases left out."""
    return CaseData(spark, root).profiler.profile("patients", feature)


def distinct_cases(spark: SparkSession, root: str, feature: str = "occurcountry") -> DataFrame:
    """Distinct reports per value of a patient feature, bad cases left out."""
    return patient_profile(spark, root, feature).select("value", "cases")


def distinct_deaths(spark: SparkSession, root: str, feature: str = "occurcountry") -> DataFrame:
    """Distinct reports with a death per value of a patient feature, bad cases left out."""
    return patient_profile(spark, root, feature).select("value", "deaths")


def drug_profile(spark: SparkSession, root: str, feature: str = "brand_name") -> DataFrame:
    """Cases and row-counted deaths per value of a drug feature, bad cases left out."""
    return CaseData(spark, root).profiler.profile("drugs", feature, deaths="rows")


def drug_profile_distinct_deaths(spark: SparkSession, root: str, feature: str = "brand_name") -> DataFrame:
    """Drug-feature profile with deaths as distinct reports flagged as deaths."""
    return CaseData(spark, root).profiler.profile("drugs", feature, deaths="distinct")


def flagged_rows(spark: SparkSession, root: str, feature: str = "brand_name") -> DataFrame:
    """Joined drug-patient rows carrying any death flag per value of a drug feature."""
    return drug_profile(spark, root, feature).select("value", "deaths")


def reaction_profile(spark: SparkSession, root: str, feature: str = "reactionmeddrapt") -> DataFrame:
    """Cases and row-counted deaths per value of a reaction feature, bad cases left out."""
    return CaseData(spark, root).profiler.profile("reactions", feature, deaths="rows")


def all_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every feature of the three entity tables profiled into one long table."""
    return CaseData(spark, root).profiler.all_profiles()


def reaction_outcome_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cases and row-counted deaths per reaction term and outcome code, bad cases left out."""
    profiler = CaseData(spark, root).profiler
    return profiles.child_pair_profile(profiler.tables["reactions"], profiler.outcomes, "reactionmeddrapt", "reactionoutcome", CFG)


#: Women who took one brand.
COHORT = (("patients", "patientsex", "2"), ("drugs", "brand_name", "VELMORANE"))


def cohort_profile(spark: SparkSession, root: str, conditions: tuple = COHORT, entity: str = "reactions", feature: str = "reactionmeddrapt") -> DataFrame:
    """Cases and deaths per value of a feature over the cases that meet all conditions, bad cases left out.

    A condition is an entity, one of its features and a value; all rows of the chosen cases are profiled.
    """
    profiler = CaseData(spark, root).profiler
    if conditions:
        profiler = profiler.of_cases(cohorts.cohort_ids(profiler.tables, conditions, CFG))
    return profiler.profile(entity, feature)


def bad_case_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Cases and deaths that each minimum length of the product lists would exclude as contradictory."""
    return cohorts.bad_case_sensitivity(CaseData(spark, root).reports, cfg=CFG)


def _one_profile(spark, root, entity, feature):
    profile = CaseData(spark, root).profiler.profile(entity, feature)
    return profile.select(F.lit(entity).alias("entity"), F.lit(feature).alias("feature"), "value", "cases", "deaths")


def null_group_filter(spark: SparkSession, root: str, entity: str = "patients", feature: str = "occurcountry", show_null: bool = False) -> DataFrame:
    """One feature's profile with its null group hidden unless ``show_null``."""
    profile = CaseData(spark, root).profiler.profile(entity, feature)
    return summaries.null_group_filter(profile, show_null)


def cases_vs_deaths(spark: SparkSession, root: str, entity: str = "patients", feature: str = "occurcountry", show_null: bool = False) -> DataFrame:
    """One (cases, deaths) point per value of a chosen feature."""
    profile = CaseData(spark, root).profiler.profile(entity, feature)
    return summaries.cases_vs_deaths(profile, show_null)


def value_breakdown(spark: SparkSession, root: str, entity: str = "patients", feature: str = "occurcountry", show_null: bool = False) -> DataFrame:
    """Each shown value's cases and its share of the shown cases."""
    profile = _one_profile(spark, root, entity, feature)
    return summaries.value_breakdown(profile, show_null).select("value", "cases", "share")


def unique_values(spark: SparkSession, root: str) -> DataFrame:
    """Groups per feature profile, the null group included."""
    return summaries.unique_values(all_profiles(spark, root))


def average_cases(spark: SparkSession, root: str) -> DataFrame:
    """Mean cases per group of each feature profile, and its half-even rounding."""
    return summaries.average_cases(all_profiles(spark, root))


def null_percentage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each feature's cases in its null group, as a truncated percent label."""
    return summaries.null_percentage(all_profiles(spark, root))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feature: unique values, average cases and null percentage."""
    return summaries.feature_summary(all_profiles(spark, root))


def percent_label(spark: SparkSession, root: str) -> DataFrame:
    """Each country's deaths over cases as a truncated whole-percent label."""
    profile = CaseData(spark, root).profiler.profile("patients", "occurcountry")
    return summaries.death_percent_label(profile)


# --- versions and copies ---------------------------------------------------


def latest_report_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per case: highest version, later deliveries winning ties."""
    return latest_versions(CaseData(spark, root).reports_with_arrival, CFG)


def death_flag_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Cases whose death flag was added by a later version."""
    return flag_revisions(CaseData(spark, root).reports_with_arrival, CFG)


def exact_duplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    """Report rows stored more than once with identical content."""
    return identical_rows(CaseData(spark, root).reports, CFG)


# --- data quality ----------------------------------------------------------


def date_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How the three report dates parse: full, month only, invalid or missing."""
    return quality.date_quality_report(CaseData(spark, root).reports, CFG)


def column_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of every column of the four case tables."""
    return quality.column_null_rates(CaseData(spark, root).tables.as_dict())


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each export file's claimed result count against the rows loaded from it."""
    data = CaseData(spark, root)
    return quality.manifest_reconciliation(data.manifest, data.reports, CFG)


def late_reports(spark: SparkSession, root: str) -> DataFrame:
    """Report rows carried by a file of a later year than they were received."""
    return quality.late_reports(CaseData(spark, root).reports_with_arrival, CFG)


def redelivery_dedupe(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export paths delivered more than once: the kept delivery and the rows of the dropped ones.

    The four case tables are stored without the dropped rows.
    """
    data = CaseData(spark, root)
    kept = quality.remove_redelivered(data.reports, data.manifest, CFG)
    loads.full_reload(spark, kept, folder or store.run_folder(spark, "redelivery_dedupe"), CFG)
    return quality.redelivery_dedupe(data.manifest, data.reports, CFG)


def text_variant_terms(spark: SparkSession, root: str) -> DataFrame:
    """Reaction terms that differ only in letter case or spacing."""
    return quality.text_variant_terms(flat_reactions(CaseData(spark, root).reports, CFG), CFG.reaction_order_col)


def country_code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Occurrence country codes that differ from another one only in letter case or spacing."""
    return quality.code_variants(CaseData(spark, root).reports.select("occurcountry"))


def bad_case_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of reports per data year that contain a contradictory drug."""
    return quality.bad_case_rate_by_year(CaseData(spark, root).reports_with_arrival, CFG)


# --- case analytics --------------------------------------------------------


def _current(spark, root, values, exclude_bad=True):
    return current_values(CaseData(spark, root).reports_with_arrival, values, CFG, exclude_bad)


def death_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Cases, deaths and death rate per normalised country over current, non-contradictory cases."""
    cases = _current(spark, root, {"country": signals.country_code(CFG), "died": signals.death_flag(CFG)})
    return signals.death_rate_by_country(cases)


def age_in_years_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cases and deaths per ten-year onset-age band, ages converted to years by their unit."""
    cases = _current(spark, root, {"age_years": signals.onset_age_years(CFG), "died": signals.death_flag(CFG)})
    return signals.age_band_profile(cases)


def polypharmacy_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reports and deaths by the number of drugs a current case lists (bad cases included)."""
    drugs = F.col(f"{CFG.patient_col}.{CFG.drug_list}")
    count = F.coalesce(F.size(drugs), F.lit(0)).cast("int")
    count = F.when(drugs.isNull(), F.lit(0)).otherwise(count)
    cases = _current(spark, root, {"drug_count": count, "died": signals.death_flag(CFG)}, exclude_bad=False)
    return signals.polypharmacy_distribution(cases)


def _brand_term_cases(spark, root):
    return _current(spark, root, {"brands": signals.brand_set(CFG), "terms": signals.term_set(CFG)})


def drug_reaction_signals(spark: SparkSession, root: str, min_cases: int = 3) -> DataFrame:
    """PRR and ROR of each brand and reaction-term pair over current, non-contradictory cases."""
    cases = store.stored(_brand_term_cases(spark, root), store.run_folder(spark, "brand_term_cases"))
    total = cases.count()
    return signals.drug_reaction_signals(cases, total, min_cases)


def signal_trend_by_year(spark: SparkSession, root: str, min_cases: int = 3) -> DataFrame:
    """PRR and ROR of each brand and reaction-term pair per data year, to see when a signal appears.

    A year's cases are those delivered in it, each by its highest version of that year; bad cases of any year are left out.
    """
    data = CaseData(spark, root)
    rows = profiles.exclude_bad_cases(data.reports_with_arrival.where("data_year is not null"), data.profiler.bad_ids, CFG)
    version = version_number(CFG.version_col)
    rank = F.struct(version.isNotNull(), F.coalesce(version, F.lit(0)))
    cases = pooled_sets(rows, ["data_year", ID], rank, {"brands": signals.brand_set(CFG), "terms": signals.term_set(CFG)})
    return signals.signal_trend(store.stored(cases, store.run_folder(spark, "signal_trend")), min_cases)


def drug_pair_death_risk(spark: SparkSession, root: str, min_cases: int = 5) -> DataFrame:
    """Death rate of current cases listing two brands together, beside that of cases listing only one of them."""
    data = CaseData(spark, root)
    rows = profiles.exclude_bad_cases(data.reports_with_arrival, data.profiler.bad_ids, CFG)
    cases = pooled_sets(rows, [ID], case_store.row_rank(CFG), {"brands": signals.brand_set(CFG)}, {"died": signals.death_flag(CFG)})
    return signals.drug_pair_death_risk(store.stored(cases, store.run_folder(spark, "drug_pairs")), min_cases)


def case_contradictions(spark: SparkSession, root: str) -> DataFrame:
    """Every case that contradicts itself, with the reasons and the number of rows that show them.

    The result is stored. Given to ``Profiler`` as the table ``badcases``, it keeps all these cases out of the profiles.
    """
    return store.stored(contradictory_cases(CaseData(spark, root).reports, CFG), store.run_folder(spark, "case_contradictions"))


def pre_treatment_features(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table: what was known of each current case before treatment, and whether the patient died; stored."""
    data, folder = CaseData(spark, root), store.run_folder(spark, "pre_treatment_features")
    known = case_store.pick_current_values(data.reports_with_arrival.drop("data_year"), model.pre_treatment_values(CFG), folder, CFG)
    return store.stored(profiles.exclude_bad_cases(known, data.profiler.bad_ids, CFG), f"{folder}/features")


def _consistent_cases(spark, root):
    """The current row of every case without a contradictory drug in any of its rows."""
    data = CaseData(spark, root)
    current = case_store.pick_current(data.reports_with_arrival.drop("data_year"), CFG)
    return profiles.exclude_bad_cases(current, data.profiler.bad_ids, CFG)


def death_rate_outliers(spark: SparkSession, root: str, min_cases: int = 50, min_z: float = 3.0) -> DataFrame:
    """The values of all features whose cases die far more or less often than all cases do."""
    current = store.stored(_consistent_cases(spark, root).drop("arrived_at"), store.run_folder(spark, "death_rate_outliers"))
    return outliers.death_rate_outliers(UnrankedTables(current, CFG), min_cases, min_z, CFG)


def missing_drug_brands(spark: SparkSession, root: str) -> DataFrame:
    """The brand behind each reported product name, for drugs that came without one.

    The drugs table is stored with these brands filled in, as ``drugs`` beside the ``names`` returned here.
    """
    data, folder = CaseData(spark, root), store.run_folder(spark, "missing_drug_brands")
    names = store.stored(brand_names.missing_drug_brands(brand_names.named_drugs(data.reports, CFG), CFG), f"{folder}/names")
    store.write_parquet(brand_names.fill_brands(data.tables.drugs, names, CFG), f"{folder}/drugs")
    return names


def prior_brand_risk(spark: SparkSession, root: str) -> DataFrame:
    """For each current case and brand, the cases and deaths known of the brand when the case was first reported."""
    data, folder = CaseData(spark, root), store.run_folder(spark, "prior_brand_risk")
    rows = data.reports_with_arrival.drop("data_year")
    states = store.stored(brand_history.case_states(rows, case_store.row_rank(CFG), CFG), f"{folder}/states")
    current = case_store.pick_current_values(rows, {"brands": signals.brand_set(CFG)}, folder, CFG)
    cases = profiles.exclude_bad_cases(current, data.profiler.bad_ids, CFG)
    return brand_history.prior_brand_risk(cases, states, CFG)


def possible_duplicate_cases(spark: SparkSession, root: str, min_shared: int = 3, min_percent: int = 50) -> DataFrame:
    """Pairs of cases that share most brands and reactions, and whether their senders declare them duplicates."""
    data, folder = CaseData(spark, root), store.run_folder(spark, "possible_duplicates")
    current = case_store.pick_current(data.reports_with_arrival.drop("data_year"), CFG)
    cases = store.stored(similar_cases.comparable_cases(current, CFG), f"{folder}/cases")
    pairs = similar_cases.similar_cases(cases, min_shared, min_percent)
    groups = components.duplicate_case_groups(data.reports, f"{folder}/groups", CFG).select(ID, "group_id")
    return similar_cases.mark_declared(pairs, groups)


def top_reactions_per_drug(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k reaction terms most often reported with each brand."""
    return signals.top_reactions_per_drug(_brand_term_cases(spark, root), k)


def reaction_cooccurrence(spark: SparkSession, root: str, min_cases: int = 5) -> DataFrame:
    """Pairs of reaction terms reported together in at least ``min_cases`` cases."""
    cases = _current(spark, root, {"terms": signals.term_set(CFG)})
    return signals.reaction_cooccurrence(cases, min_cases)


def feature_death_information(spark: SparkSession, root: str) -> DataFrame:
    """Mutual information between each patient feature and the death flag."""
    data = CaseData(spark, root)
    facts = {c: F.col(c) for c in data.reports.columns if c != ID}
    facts[CFG.patient_col] = F.col(CFG.patient_col).dropFields(CFG.drug_list, CFG.reaction_list)
    patients = patients_table_of(current_values(data.reports_with_arrival, facts, CFG), CFG)
    features = [f for f in data.profiler.features()["patients"] if f != CFG.outcome_col]
    marked = patients.withColumn("died", signals.death_flag(CFG))
    long = feature_values(marked, features, keep=[ID, "died"])
    return signals.mutual_information(long.select("feature", "value", "died"))


def profile_by_year(spark: SparkSession, root: str, feature: str = "occurcountry") -> DataFrame:
    """Patient-feature profile split by the year each report row was received."""
    patients = CaseData(spark, root).profiler.patients
    died = signals.death_flag(CFG)
    rows = patients.select(
        ID, F.year("receivedate").cast("int").alias("receive_year"), value_text(patients, feature).alias("value"), died.alias("_died")
    )
    per_id = rows.groupBy("receive_year", "value", ID).agg(F.max("_died").alias("_died"))
    return per_id.groupBy("receive_year", "value").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("_died").cast("long").alias("deaths")
    )


# --- raw export documents --------------------------------------------------


def explode_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per results element of each complete raw export document."""
    split = documents.split_documents(CaseData(spark, root).raw_exports)
    elements = documents.document_elements(split)
    return elements.select(
        "file_id", F.col("position").cast("int"), documents.plain_id(F.get_json_object("element", f"$.{ID}")).alias(ID)
    )


def malformed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Raw export files whose body is not one complete JSON document, with the reason."""
    split = documents.split_documents(CaseData(spark, root).raw_exports)
    return split.where(F.col("status") == "rejected").select("file_id", "file_path", "reason", "byte_length")


def json_scan(spark: SparkSession, root: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Report rows of the complete raw documents, parsed with the declared schema.

    ``mode="FAILFAST"`` fails on the first damaged document instead.
    """
    rows = documents.scan_documents(CaseData(spark, root).raw_exports, mode=mode)
    return rows.select("file_id", ID, "occurcountry", "receivedate")


def raw_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every field in the newest raw documents with its types, and whether the stored reports have it."""
    data = CaseData(spark, root)
    elements = documents.document_elements(documents.split_documents(data.raw_exports))
    return field_catalog.field_catalog(elements, data.reports.drop(CFG.file_col).schema)


def raw_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate the raw documents, quarantine bad files and elements, store the good reports."""
    return loads.ingest_documents(spark, CaseData(spark, root).raw_exports, store.run_folder(spark, "raw_json_ingest"), CFG)


# --- stored tables ---------------------------------------------------------


def full_reload(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and overwrite the four stored tables from all reports; stored row counts."""
    return loads.full_reload(spark, CaseData(spark, root).reports, store.run_folder(spark, "full_reload"), CFG)


def batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the four tables one data-year batch at a time into batch-partitioned storage."""
    data = CaseData(spark, root)
    return loads.batch_load(spark, data.reports, data.manifest, store.run_folder(spark, "batch_load"), cfg=CFG)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Store the four tables in buckets by report id, then read them back in parallel: rows and distinct report ids."""
    tables = loads.bucketed_reload(CaseData(spark, root).reports, store.run_folder(spark, "table_scan"), CFG)
    return loads.count_tables(tables, CFG)


def profile_build(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables, the long profile and the feature summary; returns the stored profile."""
    return loads.build_profiles(spark, CaseData(spark, root).reports, store.run_folder(spark, "profile_build"), CFG)


def jdbc_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace the four tables in an embedded database through JDBC; counts read back."""
    url = store.embedded_derby_url()
    return loads.jdbc_reload(spark, CaseData(spark, root).reports, url, dict(store.DERBY_PROPERTIES), CFG)


def jdbc_append(spark: SparkSession, root: str) -> DataFrame:
    """First data year overwrites the database tables, later years append; counts read back."""
    data = CaseData(spark, root)
    url = store.embedded_derby_url()
    return loads.jdbc_batches(spark, data.reports, data.manifest, url, dict(store.DERBY_PROPERTIES), cfg=CFG)


def quarterly_merge(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Upsert the newest raw deliveries into a stored table with one row per case, kept in ``folder`` between runs."""
    data = CaseData(spark, root)
    folder = folder or store.run_folder(spark, "quarterly_merge")
    arrivals = data.manifest.select(F.col("file_id").alias(CFG.file_col), "arrived_at")
    split = documents.split_documents(data.raw_exports)
    elements = documents.document_elements(split).where(F.get_json_object("element", f"$.{ID}").isNotNull())
    raw_reports = documents.reports_from_documents(elements, CFG)
    raw_arrivals = data.raw_exports.select(F.col("file_id").alias(CFG.file_col), F.col("received_at").alias("arrived_at"))
    loads.merge_into_current(spark, loads.merge_candidates(data.reports, arrivals, CFG), folder)
    return loads.merge_into_current(spark, loads.merge_candidates(raw_reports, raw_arrivals, CFG), folder).select(*loads.CURRENT_COLUMNS)


def current_case_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the four tables over each case's current row alone; rows and cases stored in each table."""
    folder = folder or store.run_folder(spark, "current_cases")
    case_store.build_store(spark, CaseData(spark, root).reports_with_arrival, folder, cfg=CFG)
    return case_store.stored_cases(spark, folder, CFG)


def quarterly_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the newest raw deliveries into the store of current cases; what changed for each delivered case.

    The store in ``folder`` is kept between runs: it is built from the report rows only if it does not exist
    yet, and a second run with the same deliveries leaves it as it is. Without ``folder`` a new store is made.
    Damaged files and elements without an id go to quarantine tables below ``deliveries``, a new folder for each run.
    """
    data, folder = CaseData(spark, root), folder or store.run_folder(spark, "current_cases")
    if case_store.ids_per_range_of(spark, folder) is None:
        case_store.build_store(spark, data.reports_with_arrival, folder, cfg=CFG)
    received = f"{folder}/deliveries/{uuid.uuid4().hex}"
    loads.ingest_documents(spark, data.raw_exports, received, CFG)
    arrivals = data.raw_exports.select(F.col("file_id").alias(CFG.file_col), F.col("received_at").alias("arrived_at"))
    delivered = store.read_stored(spark, received, "reports").join(arrivals, on=CFG.file_col, how="left")
    return case_store.refresh_store(spark, delivered, folder, CFG)


# --- sketches, graphs and models -------------------------------------------


def approx_distinct_cases(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports per exact occurrence country, estimated with mergeable per-file sketches."""
    reports = CaseData(spark, root).reports
    sketches_ = sketches.distinct_sketches(reports, "occurcountry", ID, CFG.file_col)
    merged = sketches.merge_distinct_sketches(sketches_, "occurcountry")
    return merged.select(F.col("occurcountry").alias("value"), F.col("estimate").alias("cases_estimate"))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of onset age in years per country."""
    cases = _current(spark, root, {"country": signals.country_code(CFG), "age_years": signals.onset_age_years(CFG)})
    return sketches.approx_quantiles(cases, "country", "age_years", (0.5, 0.9))


def heavy_hitter_brands(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Brands that make up at least ``share`` of all drug elements, with their counts."""
    drugs = flat_drugs(CaseData(spark, root).reports, CFG)
    brands = drugs.select(normal_code(first_element("brand_name")).alias("brand"))
    total = brands.count()
    return sketches.heavy_hitters(brands, "brand", total, share)


def duplicate_case_groups(spark: SparkSession, root: str) -> DataFrame:
    """Cases linked as duplicates, transitively, with their group id and size."""
    return components.duplicate_case_groups(CaseData(spark, root).reports, store.run_folder(spark, "duplicate_case_groups"), CFG)


def _model_inputs(spark, root):
    data = CaseData(spark, root)
    cases = current_values(data.reports_with_arrival, model.model_values(CFG), CFG)
    frame = store.stored(cases, store.run_folder(spark, "death_risk"))
    return frame, model.fit_death_model(frame)


def death_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Death probability of every current, non-contradictory case from a model trained off the holdout."""
    frame, fitted = _model_inputs(spark, root)
    return model.score_cases(fitted, frame, CFG)


def death_risk_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Model features ranked by how much they move the learned death risk."""
    frame, fitted = _model_inputs(spark, root)
    return model.model_drivers(spark, fitted, frame)
