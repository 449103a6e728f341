-- PRR and ROR per data year, brand and term with at least three cases of that year.
WITH bad AS (
  SELECT DISTINCT safetyreportid FROM (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports)
  WHERE coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
     OR coalesce(len(e.product.product_type) >= 5, false)
), r AS (
  SELECT s.safetyreportid, s.patient, f.data_year, coalesce(TRY_CAST(s.safetyreportversion AS INTEGER), -1) AS v
  FROM safety_reports s JOIN export_files f ON s.file_id = f.file_id
  WHERE s.safetyreportid NOT IN (SELECT safetyreportid FROM bad)
), cur AS (
  SELECT * FROM r QUALIFY v = max(v) OVER (PARTITION BY data_year, safetyreportid)
), b AS (
  SELECT DISTINCT data_year, safetyreportid, nullif(upper(regexp_replace(e.product.brand_name[1], '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), '') AS brand
  FROM (SELECT data_year, safetyreportid, unnest(patient.drug) AS e FROM cur)
), t AS (
  SELECT DISTINCT data_year, safetyreportid, lower(regexp_replace(regexp_replace(e.reactionmeddrapt, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS term
  FROM (SELECT data_year, safetyreportid, unnest(patient.reaction) AS e FROM cur)
), a AS (
  SELECT data_year, brand, term, COUNT(*) AS a FROM b JOIN t USING (data_year, safetyreportid)
  WHERE brand IS NOT NULL AND term IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 3
), k AS (
  SELECT data_year, brand, term, a, nb - a AS b, nt - a AS c, n - nb - nt + a AS d FROM a
  JOIN (SELECT data_year, brand, COUNT(*) AS nb FROM b GROUP BY ALL) USING (data_year, brand)
  JOIN (SELECT data_year, term, COUNT(*) AS nt FROM t GROUP BY ALL) USING (data_year, term)
  JOIN (SELECT data_year, COUNT(DISTINCT safetyreportid) AS n FROM cur GROUP BY ALL) USING (data_year)
)
SELECT data_year, brand, term, a, b, c, d,
  CASE WHEN c <> 0 THEN (a::DOUBLE / (a + b)) / (c::DOUBLE / (c + d)) END AS prr,
  CASE WHEN b <> 0 AND c <> 0 THEN (a::DOUBLE * d) / (b::DOUBLE * c) END AS ror
FROM k
