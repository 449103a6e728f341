-- One row per reaction element with its place in the list.
SELECT safetyreportid, file_id, CAST(place - 1 AS INTEGER) AS position, element.reactionmeddrapt AS reactionmeddrapt
FROM (SELECT safetyreportid, file_id, unnest(patient.reaction) AS element, generate_subscripts(patient.reaction, 1) AS place FROM safety_reports)
