"""Names and constants that describe the case-report data model.

All operators read their column names and thresholds from a ``CaseConfig`` so
the same code serves any nested parent-and-children data set; the defaults
describe drug-safety case reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 17 list-valued fields of a drug's product struct, in schema order.
PRODUCT_LIST_FIELDS = (
    "generic_name",
    "application_number",
    "brand_name",
    "manufacturer_name",
    "nui",
    "package_ndc",
    "pharm_class_cs",
    "pharm_class_epc",
    "pharm_class_moa",
    "product_ndc",
    "product_type",
    "route",
    "rxcui",
    "spl_id",
    "spl_set_id",
    "substance_name",
    "unii",
)

# Report date columns stored as text (yyyyMMdd or yyyyMM) and parsed to dates.
REPORT_DATE_COLUMNS = ("receiptdate", "receivedate", "transmissiondate")

# A drug contradicts itself when one of these product lists has at least this
# many entries (a drug has one route, one maker and one product type).
BAD_CASE_MINIMUMS = {"product_type": 5, "manufacturer_name": 5, "route": 2}

# Patient columns that are identifiers or bookkeeping, not features to profile.
PATIENT_EXCLUSIONS = (
    "safetyreportid",
    "companynumb",
    "duplicate",
    "fulfillexpeditecriteria",
    "receiptdateformat",
    "receivedateformat",
    "duplicatenumb",
    "duplicatesource",
    "reporttype",
    "safetyreportversion",
    "transmissiondateformat",
    "patientonsetageunit",
    "file_id",
)

# Drug columns that are identifiers or bookkeeping, not features to profile.
DRUG_EXCLUSIONS = (
    "safetyreportid",
    "index",
    "drug_key",
    "spl_id",
    "spl_set_id",
    "drugstartdate",
    "drugstartdateformat",
    "application_number",
    "package_ndc",
    "product_ndc",
)

# Reaction columns that are identifiers or bookkeeping, not features to profile.
REACTION_EXCLUSIONS = ("safetyreportid", "index", "reaction_key")

# Columns added by storage (partition columns) that are never features.
STORAGE_COLUMNS = ("batch", "id_range")


@dataclass(frozen=True)
class CaseConfig:
    """Column names, child lists and constants of the case-report model."""

    id_col: str = "safetyreportid"
    file_col: str = "file_id"
    version_col: str = "safetyreportversion"
    patient_col: str = "patient"
    drug_list: str = "drug"
    reaction_list: str = "reaction"
    product_col: str = "product"
    outcome_col: str = "seriousnessdeath"
    death_value: str = "1"
    drug_order_col: str = "brand_name"
    reaction_order_col: str = "reactionmeddrapt"
    optional_drug_col: str = "drugrecurrence"
    indication_col: str = "drugindication"
    unknown_marker: str = "UNK"
    date_columns: tuple = REPORT_DATE_COLUMNS
    product_lists: tuple = PRODUCT_LIST_FIELDS
    bad_case_minimums: dict = field(default_factory=lambda: dict(BAD_CASE_MINIMUMS))
    patient_exclusions: tuple = PATIENT_EXCLUSIONS
    drug_exclusions: tuple = DRUG_EXCLUSIONS
    reaction_exclusions: tuple = REACTION_EXCLUSIONS
    storage_columns: tuple = STORAGE_COLUMNS

    def exclusions(self, entity: str) -> tuple:
        lists = {
            "patients": self.patient_exclusions,
            "drugs": self.drug_exclusions,
            "reactions": self.reaction_exclusions,
        }
        return tuple(lists[entity]) + tuple(self.storage_columns)


DEFAULT_CONFIG = CaseConfig()

ENTITIES = ("patients", "drugs", "reactions")
