-- Cases (distinct ids) and deaths (joined rows with any flag) per reaction term and outcome code, bad cases left out.
WITH d AS (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports),
bad AS (
  SELECT DISTINCT safetyreportid FROM d
  WHERE coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
     OR coalesce(len(e.product.product_type) >= 5, false)
),
x AS (SELECT safetyreportid, unnest(patient.reaction) AS e FROM safety_reports)
SELECT x.e.reactionmeddrapt AS reactionmeddrapt, x.e.reactionoutcome AS reactionoutcome,
       COUNT(DISTINCT x.safetyreportid) AS cases, COUNT(p.seriousnessdeath) AS deaths
FROM x JOIN safety_reports p ON x.safetyreportid = p.safetyreportid
WHERE x.safetyreportid NOT IN (SELECT safetyreportid FROM bad)
GROUP BY 1, 2
