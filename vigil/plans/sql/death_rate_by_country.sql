-- Cases, deaths and death rate per trimmed upper-case country over current non-contradictory cases.
WITH r AS (
  SELECT s.*, f.arrived_at, f.data_year, TRY_CAST(s.safetyreportversion AS INTEGER) AS v
  FROM safety_reports s LEFT JOIN export_files f ON s.file_id = f.file_id
), bad AS (
  SELECT DISTINCT safetyreportid FROM (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports)
  WHERE coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
     OR coalesce(len(e.product.product_type) >= 5, false)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY safetyreportid
     ORDER BY (v IS NOT NULL) DESC, v DESC, arrived_at DESC NULLS LAST, file_id DESC, seriousnessdeath DESC NULLS LAST) AS rn
  FROM r
), cur AS (
  SELECT * FROM ranked WHERE rn = 1 AND safetyreportid NOT IN (SELECT safetyreportid FROM bad)
)
SELECT nullif(upper(regexp_replace(occurcountry, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), '') AS country,
       COUNT(*) AS cases, COUNT(*) FILTER (WHERE seriousnessdeath = '1') AS deaths,
       COUNT(*) FILTER (WHERE seriousnessdeath = '1') / COUNT(*) AS death_rate
FROM cur GROUP BY 1
