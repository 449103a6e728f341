-- Current row per case: highest integer version (null lowest), later arrival, higher file id.
WITH r AS (
  SELECT s.safetyreportid, TRY_CAST(s.safetyreportversion AS INTEGER) AS version, s.file_id, s.seriousnessdeath, f.arrived_at
  FROM safety_reports s LEFT JOIN export_files f ON s.file_id = f.file_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY safetyreportid
           ORDER BY (version IS NOT NULL) DESC, version DESC, arrived_at DESC NULLS LAST, file_id DESC, seriousnessdeath DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY safetyreportid) AS rows
  FROM r
)
SELECT safetyreportid, version, file_id, seriousnessdeath, rows FROM ranked WHERE rn = 1
