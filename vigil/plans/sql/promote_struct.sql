-- The report's fields, then the patient's without its two lists.
SELECT * EXCLUDE (patient), patient.patientonsetage, patient.patientonsetageunit, patient.patientsex, patient.patientweight,
  patient.patientagegroup, patient.patientdeath, patient.summary
FROM safety_reports
