"""The four case tables built from nested report rows.

* ``patients``  one flat row per report row, three parsed dates
* ``drugs``     one cleaned, keyed row per drug element (bad cases included)
* ``reactions`` one keyed row per reaction element
* ``badcases``  the report id of every drug whose product details contradict themselves

Each builder reads only the columns it needs, so with a columnar source the
four tables together decode each input column about once (nested schema
pruning keeps, for example, the drug lists out of the patients scan).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.config import DEFAULT_CONFIG, CaseConfig
from vigil.functions.arrays import first_element
from vigil.functions.dates import parse_report_date
from vigil.functions.keys import child_key
from vigil.functions.text import unknown_to_null
from vigil.operators.cleaning import cardinality_filter, rank_in_group
from vigil.operators.nested import explode_children, flatten_nested, rebalance_exploded


_ORDERED = "_ordered"


def patients_table(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every scalar leaf outside the drug and reaction lists, named by leaf, with parsed dates."""
    patient = cfg.patient_col
    flat = flatten_nested(reports, exclude_paths=(f"{patient}.{cfg.drug_list}", f"{patient}.{cfg.reaction_list}"))
    dates = {c: parse_report_date(F.col(c)) for c in cfg.date_columns if c in flat.columns}
    return flat.withColumns(dates)


def flat_drugs(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG, source_cols: tuple = (), spread: bool = True) -> DataFrame:
    """One row per drug element: the id, ``source_cols``, and every leaf of the element.

    Product lists stay lists; nothing is cleaned yet. ``source_cols`` may name
    report columns (``file_id``) and ``position``, the element's list index.
    A report row may carry hundreds of drugs and a file may be one huge row
    group, so the exploded rows are rebalanced by report id (hot ids split
    by adaptive execution) before any further work. They are flattened first, so
    that only the fields a job uses are read and moved; ``spread=False`` leaves
    rows where they are, for jobs that only filter them.
    """
    keep = [cfg.id_col] + [c for c in source_cols if c != "position"]
    elements = explode_children(reports, f"{cfg.patient_col}.{cfg.drug_list}", keep=keep, element="_drug")
    cols = keep + (["position"] if "position" in source_cols else [])
    flat = flatten_nested(elements.select(*cols, "_drug"))
    return rebalance_exploded(flat, cfg.id_col) if spread else flat


def flat_reactions(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG, source_cols: tuple = (), spread: bool = True) -> DataFrame:
    """One row per reaction element: the id, ``source_cols`` and the element's fields; ``spread`` as for drugs."""
    keep = [cfg.id_col] + [c for c in source_cols if c != "position"]
    elements = explode_children(reports, f"{cfg.patient_col}.{cfg.reaction_list}", keep=keep, element="_reaction")
    cols = keep + (["position"] if "position" in source_cols else [])
    flat = flatten_nested(elements.select(*cols, "_reaction"))
    return rebalance_exploded(flat, cfg.id_col) if spread else flat


def clean_drugs(drugs: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cut the product lists to their first element, drop the optional column, null unknown indications."""
    lists = {c: first_element(F.col(c)) for c in cfg.product_lists if c in drugs.columns}
    cleaned = drugs.withColumns(lists)
    if cfg.optional_drug_col in cleaned.columns:
        cleaned = cleaned.drop(cfg.optional_drug_col)
    if cfg.indication_col in cleaned.columns:
        cleaned = cleaned.withColumn(cfg.indication_col, unknown_to_null(F.col(cfg.indication_col), cfg.unknown_marker))
    return cleaned


def drug_order_keys(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(id, first brand name)`` per drug element, reading only the brand lists."""
    brands = F.col(f"{cfg.patient_col}.{cfg.drug_list}.{cfg.product_col}.{cfg.drug_order_col}")
    firsts = F.transform(brands, lambda names: first_element(names))
    return reports.select(cfg.id_col, F.explode(firsts).alias(cfg.drug_order_col))


def reaction_order_keys(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(id, term)`` per reaction element, reading only the terms."""
    terms = F.col(f"{cfg.patient_col}.{cfg.reaction_list}.{cfg.reaction_order_col}")
    return reports.select(cfg.id_col, F.explode(terms).alias(cfg.reaction_order_col))


def drugs_table(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG, source_cols: tuple = ()) -> DataFrame:
    """Cleaned, keyed drug rows: ``index`` ranks by first brand name within the report id."""
    # The join with the ranks deals the rows out, so they are not moved before it.
    cleaned = clean_drugs(flat_drugs(reports, cfg, source_cols, spread=False), cfg)
    ranked = rank_in_group(cleaned, cfg.id_col, cfg.drug_order_col, "index", keys=drug_order_keys(reports, cfg))
    keyed = ranked.withColumn("drug_key", child_key(F.col(cfg.id_col), F.col("index")))
    order = [c for c in cleaned.columns] + ["index", "drug_key"]
    return keyed.select(*order)


def reactions_table(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG, source_cols: tuple = ()) -> DataFrame:
    """Keyed reaction rows: ``index`` ranks by term within the report id."""
    flat = flat_reactions(reports, cfg, source_cols, spread=False)
    ranked = rank_in_group(flat, cfg.id_col, cfg.reaction_order_col, "index", keys=reaction_order_keys(reports, cfg))
    keyed = ranked.withColumn("reaction_key", child_key(F.col(cfg.id_col), F.col("index")))
    return keyed.select(*flat.columns, "index", "reaction_key")


def bad_cases_table(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The report id of every contradictory drug element, judged on the uncut lists; not deduplicated."""
    drugs = flat_drugs(reports, cfg, spread=False)
    return cardinality_filter(drugs, cfg.bad_case_minimums).select(cfg.id_col)


class CaseTables:
    """The four case tables over one set of report rows, each built on first use.

    PySpark analyses every DataFrame as it is built, so building only the
    tables a job touches keeps its planning time small.
    """

    def __init__(self, reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG):
        self.reports = reports
        self.cfg = cfg

    @cached_property
    def patients(self) -> DataFrame:
        return patients_table(self.reports, self.cfg)

    @cached_property
    def drugs(self) -> DataFrame:
        return drugs_table(self.reports, self.cfg)

    @cached_property
    def reactions(self) -> DataFrame:
        return reactions_table(self.reports, self.cfg)

    @cached_property
    def badcases(self) -> DataFrame:
        return bad_cases_table(self.reports, self.cfg)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def as_dict(self) -> dict:
        return {name: self[name] for name in ("patients", "drugs", "reactions", "badcases")}


class UnrankedTables(CaseTables):
    """The case tables without ranks and keys, which cost a count and a join that profiles do not need."""

    @cached_property
    def drugs(self) -> DataFrame:
        return clean_drugs(flat_drugs(self.reports, self.cfg, spread=False), self.cfg)

    @cached_property
    def reactions(self) -> DataFrame:
        return flat_reactions(self.reports, self.cfg, spread=False)


class DealtTables(CaseTables):
    """The case tables with their rows dealt out by report id into ``parts`` partitions, for stores in buckets by that id.

    All rows of a report id have to meet there, so they are ranked where they are and move only once.
    """

    def __init__(self, reports: DataFrame, parts: int, cfg: CaseConfig = DEFAULT_CONFIG):
        super().__init__(reports, cfg)
        self.parts = parts

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.parts, self.cfg.id_col)

    def _ranked(self, rows: DataFrame, order_col: str, key: str) -> DataFrame:
        order = Window.partitionBy(self.cfg.id_col).orderBy(F.col(order_col).asc_nulls_first())
        ranked = self._dealt(rows).withColumn("index", F.rank().over(order))
        return ranked.withColumn(key, child_key(F.col(self.cfg.id_col), F.col("index")))

    @cached_property
    def patients(self) -> DataFrame:
        return self._dealt(patients_table(self.reports, self.cfg))

    @cached_property
    def drugs(self) -> DataFrame:
        return self._ranked(clean_drugs(flat_drugs(self.reports, self.cfg, spread=False), self.cfg), self.cfg.drug_order_col, "drug_key")

    @cached_property
    def reactions(self) -> DataFrame:
        return self._ranked(flat_reactions(self.reports, self.cfg, spread=False), self.cfg.reaction_order_col, "reaction_key")

    @cached_property
    def badcases(self) -> DataFrame:
        return self._dealt(bad_cases_table(self.reports, self.cfg))


class CurrentCaseTables(CaseTables):
    """The case tables over report rows of which no two share an id, so that ranks are found inside each row's own lists."""

    @cached_property
    def drugs(self) -> DataFrame:
        cfg = self.cfg
        names = F.col(f"{cfg.patient_col}.{cfg.drug_list}.{cfg.product_col}.{cfg.drug_order_col}")
        rows = self.reports.withColumn(_ORDERED, F.sort_array(F.transform(names, first_element)))
        cleaned = clean_drugs(flat_drugs(rows, cfg, (_ORDERED,), spread=False), cfg)
        return self._ranked(cleaned, cfg.drug_order_col, "drug_key")

    @cached_property
    def reactions(self) -> DataFrame:
        cfg = self.cfg
        rows = self.reports.withColumn(_ORDERED, F.sort_array(F.col(f"{cfg.patient_col}.{cfg.reaction_list}.{cfg.reaction_order_col}")))
        return self._ranked(flat_reactions(rows, cfg, (_ORDERED,), spread=False), cfg.reaction_order_col, "reaction_key")

    def _ranked(self, elements: DataFrame, order_col: str, key: str) -> DataFrame:
        """``elements`` with ``index``, the place of the first equal value in order (nulls first), and their key."""
        rank = F.when(F.col(order_col).isNull(), 1).otherwise(F.array_position(_ORDERED, F.col(order_col))).cast("int")
        ranked = elements.withColumn("index", rank).drop(_ORDERED)
        return ranked.withColumn(key, child_key(F.col(self.cfg.id_col), F.col("index")))


def build_case_tables(reports: DataFrame, cfg: CaseConfig = DEFAULT_CONFIG) -> CaseTables:
    """All four tables over ``reports`` (lazy; each is planned when first used)."""
    return CaseTables(reports, cfg)
