-- Reaction terms of women who took the brand VELMORANE: distinct cases and joined rows with any death flag.
WITH d AS (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports),
bad AS (
  SELECT DISTINCT safetyreportid FROM d
  WHERE coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
     OR coalesce(len(e.product.product_type) >= 5, false)
),
chosen AS (
  SELECT safetyreportid FROM safety_reports WHERE patient.patientsex = '2'
  INTERSECT SELECT safetyreportid FROM d WHERE e.product.brand_name[1] = 'VELMORANE'
  EXCEPT SELECT safetyreportid FROM bad
),
x AS (SELECT safetyreportid, unnest(patient.reaction) AS e FROM safety_reports)
SELECT x.e.reactionmeddrapt AS value, COUNT(DISTINCT x.safetyreportid) AS cases, COUNT(p.seriousnessdeath) AS deaths
FROM x JOIN safety_reports p ON x.safetyreportid = p.safetyreportid
WHERE x.safetyreportid IN (SELECT safetyreportid FROM chosen)
GROUP BY 1
