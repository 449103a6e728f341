-- Cases (distinct ids) and deaths (joined rows with any flag) per first brand name, bad cases left out.
WITH d AS (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports),
bad AS (
  SELECT DISTINCT safetyreportid FROM d
  WHERE coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
     OR coalesce(len(e.product.product_type) >= 5, false)
)
SELECT d.e.product.brand_name[1] AS value,
       COUNT(DISTINCT d.safetyreportid) AS cases,
       COUNT(p.seriousnessdeath) AS deaths
FROM d JOIN safety_reports p ON d.safetyreportid = p.safetyreportid
WHERE d.safetyreportid NOT IN (SELECT safetyreportid FROM bad)
GROUP BY 1
