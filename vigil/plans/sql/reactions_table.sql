-- Reactions table: one row per reaction element, ranked by term within the report id.
WITH x AS (SELECT safetyreportid, unnest(patient.reaction) AS e FROM safety_reports),
c AS (SELECT safetyreportid, e.reactionmeddrapt AS reactionmeddrapt, e.reactionmeddraversionpt AS reactionmeddraversionpt,
             e.reactionoutcome AS reactionoutcome FROM x)
SELECT *, CAST(rank() OVER (PARTITION BY safetyreportid ORDER BY reactionmeddrapt ASC NULLS FIRST) AS INTEGER) AS "index",
  safetyreportid || '-' || CAST(rank() OVER (PARTITION BY safetyreportid ORDER BY reactionmeddrapt ASC NULLS FIRST) AS VARCHAR) AS reaction_key
FROM c
