-- Cases and deaths per receive year and occurrence country, bad cases left out.
WITH bad AS (
  SELECT DISTINCT safetyreportid FROM (SELECT safetyreportid, unnest(patient.drug) AS e FROM safety_reports)
  WHERE coalesce(len(e.product.route) >= 2, false) OR coalesce(len(e.product.manufacturer_name) >= 5, false)
     OR coalesce(len(e.product.product_type) >= 5, false)
), p AS (
  SELECT safetyreportid, occurcountry, seriousnessdeath,
    CAST(year(CASE WHEN regexp_full_match(receivedate, '[0-9]{8}') THEN try_strptime(receivedate, '%Y%m%d')::DATE
         WHEN regexp_full_match(receivedate, '[0-9]{6}') THEN try_strptime(receivedate || '01', '%Y%m%d')::DATE END) AS INTEGER) AS receive_year
  FROM safety_reports WHERE safetyreportid NOT IN (SELECT safetyreportid FROM bad)
)
SELECT receive_year, occurcountry AS value, COUNT(DISTINCT safetyreportid) AS cases,
       COUNT(DISTINCT CASE WHEN seriousnessdeath = '1' THEN safetyreportid END) AS deaths
FROM p GROUP BY 1, 2
