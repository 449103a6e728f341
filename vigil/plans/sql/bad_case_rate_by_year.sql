-- Per data year: distinct reports, those with a contradictory drug among that year's rows, and the share.
WITH d AS (
  SELECT s.safetyreportid, f.data_year,
    coalesce(list_bool_or(list_transform(s.patient.drug, lambda e:
      coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
      OR coalesce(len(e.product.product_type) >= 5, false))), false) AS bad
  FROM safety_reports s JOIN export_files f ON s.file_id = f.file_id
), c AS (SELECT data_year, safetyreportid, bool_or(bad) AS bad FROM d GROUP BY 1, 2)
SELECT data_year, COUNT(*) AS reports, COUNT(*) FILTER (WHERE bad) AS bad_reports,
       COUNT(*) FILTER (WHERE bad) / COUNT(*) AS bad_share
FROM c GROUP BY data_year
