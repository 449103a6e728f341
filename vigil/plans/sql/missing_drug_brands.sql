-- The brand behind each reported product name: its own, or that of the longest known name it begins with.
WITH e AS (
  SELECT safetyreportid, lower(regexp_replace(regexp_replace(replace(e.medicinalproduct, '®', ''), '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS name,
    nullif(upper(regexp_replace(e.product.brand_name[1], '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g')), '') AS brand
  FROM (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports)
), c AS (
  SELECT name, COUNT(DISTINCT safetyreportid) AS cases, COUNT(DISTINCT CASE WHEN brand IS NULL THEN safetyreportid END) AS missing
  FROM e WHERE name <> '' GROUP BY name
), own AS (
  SELECT name, brand, COUNT(DISTINCT safetyreportid) AS support FROM e WHERE brand IS NOT NULL AND name <> '' GROUP BY name, brand
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY COUNT(DISTINCT safetyreportid) DESC, brand) = 1
)
SELECT c.name, cases, missing, own.name AS matched_name, brand, coalesce(support, 0) AS support
FROM c LEFT JOIN own ON starts_with(c.name || ' ', own.name || ' ')
QUALIFY row_number() OVER (PARTITION BY c.name ORDER BY length(own.name) DESC NULLS LAST) = 1
