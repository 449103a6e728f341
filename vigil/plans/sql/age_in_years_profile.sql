-- Cases and deaths per ten-year onset-age band over current non-contradictory cases.
WITH r AS (
  SELECT s.*, f.arrived_at, f.data_year, TRY_CAST(s.safetyreportversion AS INTEGER) AS v
  FROM safety_reports s LEFT JOIN export_files f ON s.file_id = f.file_id
), bad AS (
  SELECT DISTINCT safetyreportid FROM (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports)
  WHERE coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
     OR coalesce(len(e.product.product_type) >= 5, false)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY safetyreportid
     ORDER BY (v IS NOT NULL) DESC, v DESC, arrived_at DESC NULLS LAST, file_id DESC, seriousnessdeath DESC NULLS LAST) AS rn
  FROM r
), cur AS (
  SELECT * FROM ranked WHERE rn = 1 AND safetyreportid NOT IN (SELECT safetyreportid FROM bad)
), a AS (
  SELECT seriousnessdeath, TRY_CAST(patient.patientonsetage AS DOUBLE) AS age, patient.patientonsetageunit AS unit FROM cur
), y AS (
  SELECT seriousnessdeath, CASE unit WHEN '800' THEN age * 10.0 WHEN '801' THEN age * 1.0 / 1.0 WHEN '802' THEN age * 1.0 / 12.0
     WHEN '803' THEN age * 1.0 / 52.0 WHEN '804' THEN age * 1.0 / 365.0 WHEN '805' THEN age * 1.0 / 8760.0 END AS years FROM a
)
SELECT CAST(floor(CASE WHEN years >= 0 AND years <= 120 THEN years END / 10.0) * 10 AS INTEGER) AS age_band,
       COUNT(*) AS cases, COUNT(*) FILTER (WHERE seriousnessdeath = '1') AS deaths
FROM y GROUP BY 1
