-- Paths delivered more than once: latest delivery kept, the others dropped with their report rows.
WITH g AS (
  SELECT file_path, CAST(COUNT(*) AS INTEGER) AS copies, arg_max(file_id, (arrived_at, file_id)) AS kept_file_id,
         list(file_id) AS ids
  FROM export_files GROUP BY file_path HAVING COUNT(*) > 1
), n AS (SELECT file_id, COUNT(*) AS c FROM safety_reports GROUP BY file_id)
SELECT file_path, copies, kept_file_id,
  list_sort(list_filter(ids, lambda x: x <> kept_file_id)) AS dropped_file_ids,
  (SELECT coalesce(SUM(n.c), 0) FROM n WHERE list_contains(list_filter(ids, lambda x: x <> kept_file_id), n.file_id)) AS dropped_rows
FROM g
