-- Bad cases: the report id of every drug whose uncut product lists contradict themselves.
WITH d AS (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports)
SELECT safetyreportid FROM d
WHERE coalesce(len(e.product.route) >= 2, false)
   OR coalesce(len(e.product.manufacturer_name) >= 5, false)
   OR coalesce(len(e.product.product_type) >= 5, false)
