-- Country codes as stored whose normal form (trimmed, lower case) has at least two spellings.
WITH n AS (
  SELECT occurcountry, COUNT(*) AS rows,
         lower(regexp_replace(regexp_replace(occurcountry, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS normal_code
  FROM safety_reports WHERE occurcountry IS NOT NULL GROUP BY occurcountry
)
SELECT occurcountry, normal_code, rows FROM n WHERE normal_code IN (SELECT normal_code FROM n GROUP BY 1 HAVING COUNT(*) >= 2)
