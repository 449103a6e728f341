-- Every drug row beside the death flag of each patient row of its report.
WITH d AS (SELECT safetyreportid, unnest(patient.drug).product.brand_name[1] AS brand_name FROM safety_reports),
k AS (
  SELECT safetyreportid, brand_name,
    safetyreportid || '-' || CAST(rank() OVER (PARTITION BY safetyreportid ORDER BY brand_name ASC NULLS FIRST) AS VARCHAR) AS drug_key
  FROM d
)
SELECT k.safetyreportid, k.drug_key, k.brand_name, p.seriousnessdeath
FROM k JOIN safety_reports p ON k.safetyreportid = p.safetyreportid
