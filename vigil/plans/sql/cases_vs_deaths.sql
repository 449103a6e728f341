-- One point of cases against deaths per known occurrence country.
WITH d AS (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports),
bad AS (
  SELECT DISTINCT safetyreportid FROM d
  WHERE coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
     OR coalesce(len(e.product.product_type) >= 5, false)
),
profile AS (
  SELECT occurcountry AS value, COUNT(DISTINCT safetyreportid) AS cases,
         COUNT(DISTINCT CASE WHEN seriousnessdeath = '1' THEN safetyreportid END) AS deaths
  FROM safety_reports
  WHERE safetyreportid NOT IN (SELECT safetyreportid FROM bad) AND occurcountry IS NOT NULL
  GROUP BY occurcountry
)
SELECT value, cases AS x, deaths AS y FROM profile
