-- PRR and ROR per (brand, term) pair with at least three cases, over current non-contradictory cases.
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
), b AS (
  SELECT DISTINCT safetyreportid, nullif(upper(regexp_replace(e.product.brand_name[1], '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), '') AS brand
  FROM (SELECT safetyreportid, unnest(patient.drug) AS e FROM cur)
), bb AS (SELECT * FROM b WHERE brand IS NOT NULL),
t AS (
  SELECT DISTINCT safetyreportid,
    lower(regexp_replace(regexp_replace(e.reactionmeddrapt, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS term
  FROM (SELECT safetyreportid, unnest(patient.reaction) AS e FROM cur)
), tt AS (SELECT * FROM t WHERE term IS NOT NULL),
pa AS (SELECT brand, term, COUNT(*) AS a FROM bb JOIN tt USING (safetyreportid) GROUP BY 1, 2 HAVING COUNT(*) >= 3),
nb AS (SELECT brand, COUNT(*) AS n FROM bb GROUP BY 1),
nt AS (SELECT term, COUNT(*) AS n FROM tt GROUP BY 1),
tot AS (SELECT COUNT(*) AS n FROM cur),
k AS (
  SELECT pa.brand, pa.term, pa.a, nb.n - pa.a AS b, nt.n - pa.a AS c, tot.n - pa.a - (nb.n - pa.a) - (nt.n - pa.a) AS d
  FROM pa JOIN nb USING (brand) JOIN nt USING (term), tot
)
SELECT brand, term, a, b, c, d,
  CASE WHEN c <> 0 THEN (a::DOUBLE / (a + b)) / (c::DOUBLE / (c + d)) END AS prr,
  CASE WHEN b <> 0 AND c <> 0 THEN (a::DOUBLE * d) / (b::DOUBLE * c) END AS ror
FROM k
