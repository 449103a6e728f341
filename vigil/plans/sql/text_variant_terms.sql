-- Normal forms of reaction terms written in two or more raw spellings.
WITH x AS (SELECT unnest(patient.reaction).reactionmeddrapt AS raw FROM safety_reports),
n AS (
  SELECT raw, lower(regexp_replace(regexp_replace(raw, '^[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS normal_term
  FROM x WHERE raw IS NOT NULL
)
SELECT normal_term, COUNT(DISTINCT raw) AS variants, COUNT(*) AS rows
FROM n GROUP BY normal_term HAVING COUNT(DISTINCT raw) >= 2
