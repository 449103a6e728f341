-- Cases whose current version reports a death that their first version did not.
WITH r AS (
  SELECT s.safetyreportid, TRY_CAST(s.safetyreportversion AS INTEGER) AS version, s.file_id,
         s.seriousnessdeath = '1' AS died, s.seriousnessdeath AS flag, f.arrived_at
  FROM safety_reports s LEFT JOIN export_files f ON s.file_id = f.file_id
), o AS (
  SELECT *,
    row_number() OVER (PARTITION BY safetyreportid ORDER BY (version IS NOT NULL) DESC, version DESC, arrived_at DESC NULLS LAST, file_id DESC, flag DESC NULLS LAST) AS last_rn,
    row_number() OVER (PARTITION BY safetyreportid ORDER BY (version IS NOT NULL) ASC, version ASC, arrived_at ASC NULLS FIRST, file_id ASC, flag ASC NULLS FIRST) AS first_rn
  FROM r
)
SELECT c.safetyreportid, f.version AS first_version, c.version AS current_version
FROM o c JOIN o f ON c.safetyreportid = f.safetyreportid AND c.last_rn = 1 AND f.first_rn = 1
WHERE coalesce(c.died, false) AND NOT coalesce(f.died, false)
