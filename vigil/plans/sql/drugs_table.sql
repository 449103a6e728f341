-- Drugs table: one cleaned row per drug element, ranked by first brand name within the report id.
WITH d AS (
  SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports
), c AS (
  SELECT safetyreportid,
    e.drugcharacterization AS drugcharacterization, e.medicinalproduct AS medicinalproduct,
    CASE WHEN NOT contains(e.drugindication, 'UNK') THEN e.drugindication END AS drugindication,
    e.drugstartdate AS drugstartdate, e.drugstartdateformat AS drugstartdateformat, e.drugenddate AS drugenddate,
    e.drugdosagetext AS drugdosagetext, e.drugadministrationroute AS drugadministrationroute, e.actiondrug AS actiondrug,
    e.product.generic_name[1] AS generic_name, e.product.application_number[1] AS application_number,
    e.product.brand_name[1] AS brand_name, e.product.manufacturer_name[1] AS manufacturer_name,
    e.product.nui[1] AS nui, e.product.package_ndc[1] AS package_ndc, e.product.pharm_class_cs[1] AS pharm_class_cs,
    e.product.pharm_class_epc[1] AS pharm_class_epc, e.product.pharm_class_moa[1] AS pharm_class_moa,
    e.product.product_ndc[1] AS product_ndc, e.product.product_type[1] AS product_type, e.product.route[1] AS route,
    e.product.rxcui[1] AS rxcui, e.product.spl_id[1] AS spl_id, e.product.spl_set_id[1] AS spl_set_id,
    e.product.substance_name[1] AS substance_name, e.product.unii[1] AS unii
  FROM d
)
SELECT *, CAST(rank() OVER (PARTITION BY safetyreportid ORDER BY brand_name ASC NULLS FIRST) AS INTEGER) AS "index",
  safetyreportid || '-' || CAST(rank() OVER (PARTITION BY safetyreportid ORDER BY brand_name ASC NULLS FIRST) AS VARCHAR) AS drug_key
FROM c
