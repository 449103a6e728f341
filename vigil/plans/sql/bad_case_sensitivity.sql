-- For every minimum length of a product list: the cases with such a drug, and those of them that died.
WITH d AS (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports),
sizes AS (
  SELECT safetyreportid, 'route' AS list_name, len(e.product.route) AS size FROM d
  UNION ALL SELECT safetyreportid, 'manufacturer_name', len(e.product.manufacturer_name) FROM d
  UNION ALL SELECT safetyreportid, 'product_type', len(e.product.product_type) FROM d
),
steps AS (SELECT list_name, unnest(range(1, max(size) + 1)) AS minimum FROM sizes GROUP BY list_name),
dead AS (SELECT DISTINCT safetyreportid FROM safety_reports WHERE seriousnessdeath = '1')
SELECT s.list_name, CAST(minimum AS INTEGER) AS minimum, COUNT(DISTINCT z.safetyreportid) AS cases, COUNT(DISTINCT dead.safetyreportid) AS deaths,
       COUNT(DISTINCT z.safetyreportid) / (SELECT COUNT(DISTINCT safetyreportid) FROM safety_reports) AS case_share
FROM steps s JOIN sizes z ON z.list_name = s.list_name AND z.size >= minimum LEFT JOIN dead ON dead.safetyreportid = z.safetyreportid
GROUP BY 1, 2
