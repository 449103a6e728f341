-- One row per drug element with its place in the list.
SELECT safetyreportid, CAST(place - 1 AS INTEGER) AS position, element.medicinalproduct AS medicinalproduct
FROM (SELECT safetyreportid, unnest(patient.drug) AS element, generate_subscripts(patient.drug, 1) AS place FROM safety_reports)
