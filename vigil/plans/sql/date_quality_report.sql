-- Rows per report date column and parse outcome (full, month, invalid, missing).
WITH t AS (
  SELECT 'receiptdate' AS column_name, receiptdate AS x FROM safety_reports
  UNION ALL SELECT 'receivedate', receivedate FROM safety_reports
  UNION ALL SELECT 'transmissiondate', transmissiondate FROM safety_reports
)
SELECT column_name,
  CASE WHEN x IS NULL THEN 'missing'
       WHEN regexp_full_match(x, '[0-9]{8}') AND try_strptime(x, '%Y%m%d') IS NOT NULL THEN 'full'
       WHEN regexp_full_match(x, '[0-9]{6}') AND try_strptime(x || '01', '%Y%m%d') IS NOT NULL THEN 'month'
       ELSE 'invalid' END AS outcome,
  COUNT(*) AS rows
FROM t GROUP BY 1, 2
