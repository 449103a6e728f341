-- The report's own fields, without the patient.
SELECT * EXCLUDE (patient) FROM safety_reports
