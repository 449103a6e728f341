-- Claimed result count of each export file against the report rows loaded from it.
WITH n AS (SELECT file_id, COUNT(*) AS c FROM safety_reports GROUP BY file_id)
SELECT f.file_id, f.meta_total, coalesce(n.c, 0) AS actual_rows, coalesce(n.c, 0) - f.meta_total AS difference,
       coalesce(n.c, 0) - f.meta_total <> 0 AS mismatch
FROM export_files f LEFT JOIN n ON f.file_id = n.file_id
WHERE f.meta_total IS NOT NULL
