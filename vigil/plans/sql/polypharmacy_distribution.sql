-- Reports and deaths by the number of drugs in the current row of each case (bad cases included).
WITH r AS (
  SELECT s.*, f.arrived_at, TRY_CAST(s.safetyreportversion AS INTEGER) AS v
  FROM safety_reports s LEFT JOIN export_files f ON s.file_id = f.file_id
), cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY safetyreportid
     ORDER BY (v IS NOT NULL) DESC, v DESC, arrived_at DESC NULLS LAST, file_id DESC, seriousnessdeath DESC NULLS LAST) AS rn FROM r)
  WHERE rn = 1
)
SELECT CAST(coalesce(len(patient.drug), 0) AS INTEGER) AS drug_count, COUNT(*) AS reports,
       COUNT(*) FILTER (WHERE seriousnessdeath = '1') AS deaths
FROM cur GROUP BY 1
