-- Rows of each case that show each reason for a contradiction.
WITH r AS (
  SELECT row_number() OVER () AS n, safetyreportid, patient.drug AS drugs, seriousnessdeath,
         patient.patientdeath.patientdeathdate AS died_text
  FROM safety_reports
), e AS (
  SELECT n, safetyreportid, died_text, unnest(drugs) AS e FROM r
), d AS (
  SELECT n, safetyreportid, e.product AS p,
    CASE WHEN regexp_full_match(e.drugstartdate, '[0-9]{8}') THEN try_strptime(e.drugstartdate, '%Y%m%d') END AS starts,
    CASE WHEN regexp_full_match(e.drugenddate, '[0-9]{8}') THEN try_strptime(e.drugenddate, '%Y%m%d') END AS ends,
    CASE WHEN regexp_full_match(died_text, '[0-9]{8}') THEN try_strptime(died_text, '%Y%m%d') END AS died
  FROM e
), shown AS (
  SELECT n, safetyreportid, 'route' AS reason FROM d WHERE len(p.route) >= 2
  UNION SELECT n, safetyreportid, 'manufacturer_name' FROM d WHERE len(p.manufacturer_name) >= 5
  UNION SELECT n, safetyreportid, 'product_type' FROM d WHERE len(p.product_type) >= 5
  UNION SELECT n, safetyreportid, 'drug_dates' FROM d WHERE ends < starts
  UNION SELECT n, safetyreportid, 'drug_after_death' FROM d WHERE starts > died
  UNION SELECT n, safetyreportid, 'death_flag' FROM r WHERE died_text IS NOT NULL AND seriousnessdeath IS DISTINCT FROM '1'
)
SELECT safetyreportid, reason, COUNT(*) AS rows FROM shown GROUP BY 1, 2
