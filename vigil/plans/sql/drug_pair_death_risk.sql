-- Deaths among current cases with both brands of a pair, and among those with only one of them.
WITH bad AS (
  SELECT DISTINCT safetyreportid FROM (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports)
  WHERE coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
     OR coalesce(len(e.product.product_type) >= 5, false)
), r AS (
  SELECT s.*, rank() OVER (PARTITION BY safetyreportid
    ORDER BY TRY_CAST(safetyreportversion AS INTEGER) DESC NULLS LAST, arrived_at DESC NULLS LAST, s.file_id DESC) AS k
  FROM safety_reports s LEFT JOIN export_files f ON s.file_id = f.file_id
  WHERE safetyreportid NOT IN (SELECT safetyreportid FROM bad)
), cur AS (SELECT * FROM r WHERE k = 1),
died AS (SELECT safetyreportid, max(coalesce(seriousnessdeath = '1', false)::INT) AS died FROM cur GROUP BY 1),
b AS (
  SELECT DISTINCT safetyreportid, nullif(upper(regexp_replace(e.product.brand_name[1], '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), '') AS brand, died
  FROM (SELECT safetyreportid, unnest(patient.drug) AS e FROM cur) JOIN died USING (safetyreportid)
), pairs AS (
  SELECT x.brand AS brand_a, y.brand AS brand_b, COUNT(*) AS cases, SUM(x.died)::BIGINT AS deaths
  FROM b x JOIN b y ON x.safetyreportid = y.safetyreportid AND x.brand < y.brand GROUP BY ALL HAVING COUNT(*) >= 5
), one AS (SELECT brand, COUNT(*) AS n, SUM(died) AS d FROM b GROUP BY 1)
SELECT brand_a, brand_b, cases, deaths, deaths / cases AS death_rate,
  CASE WHEN a.n > cases THEN (a.d - deaths) / (a.n - cases) END AS rate_a,
  CASE WHEN o.n > cases THEN (o.d - deaths) / (o.n - cases) END AS rate_b
FROM pairs JOIN one a ON a.brand = brand_a JOIN one o ON o.brand = brand_b
