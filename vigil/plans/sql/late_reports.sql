-- Report rows received in a year before the data year of their file.
WITH p AS (
  SELECT s.safetyreportid, s.file_id, f.data_year,
    CASE WHEN regexp_full_match(s.receivedate, '[0-9]{8}') THEN try_strptime(s.receivedate, '%Y%m%d')::DATE
         WHEN regexp_full_match(s.receivedate, '[0-9]{6}') THEN try_strptime(s.receivedate || '01', '%Y%m%d')::DATE END AS receivedate
  FROM safety_reports s JOIN export_files f ON s.file_id = f.file_id
)
SELECT safetyreportid, file_id, receivedate, data_year, CAST(data_year - year(receivedate) AS INTEGER) AS years_late
FROM p WHERE year(receivedate) < data_year
