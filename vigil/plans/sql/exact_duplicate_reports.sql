-- Sets of report rows identical in every column (nested values included) with more than one member.
WITH g AS (
  SELECT t AS row, COUNT(*) AS copies FROM safety_reports t GROUP BY t HAVING COUNT(*) > 1
)
SELECT row.safetyreportid AS safetyreportid, row.file_id AS file_id,
       row.safetyreportversion AS safetyreportversion, copies
FROM g
