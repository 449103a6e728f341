-- One row per drug element, its fields and product lists side by side, without the optional field.
WITH d AS (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports),
f AS (SELECT safetyreportid, unnest(e) FROM d)
SELECT * EXCLUDE (drugrecurrence, product), unnest(product) FROM f
