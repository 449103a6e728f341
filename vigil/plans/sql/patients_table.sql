-- Patients table: every scalar leaf outside the drug and reaction lists, three parsed dates.
WITH r AS (SELECT * FROM safety_reports)
SELECT
  safetyreportid, file_id, safetyreportversion,
  receivedateformat,
  CASE WHEN regexp_full_match(receivedate, '[0-9]{8}') THEN try_strptime(receivedate, '%Y%m%d')::DATE
       WHEN regexp_full_match(receivedate, '[0-9]{6}') THEN try_strptime(receivedate || '01', '%Y%m%d')::DATE END AS receivedate,
  receiptdateformat,
  CASE WHEN regexp_full_match(receiptdate, '[0-9]{8}') THEN try_strptime(receiptdate, '%Y%m%d')::DATE
       WHEN regexp_full_match(receiptdate, '[0-9]{6}') THEN try_strptime(receiptdate || '01', '%Y%m%d')::DATE END AS receiptdate,
  transmissiondateformat,
  CASE WHEN regexp_full_match(transmissiondate, '[0-9]{8}') THEN try_strptime(transmissiondate, '%Y%m%d')::DATE
       WHEN regexp_full_match(transmissiondate, '[0-9]{6}') THEN try_strptime(transmissiondate || '01', '%Y%m%d')::DATE END AS transmissiondate,
  serious, seriousnessdeath, seriousnesshospitalization, seriousnesslifethreatening, seriousnessother,
  occurcountry, primarysourcecountry, reporttype, companynumb, duplicate,
  reportduplicate.duplicatesource AS duplicatesource, reportduplicate.duplicatenumb AS duplicatenumb,
  fulfillexpeditecriteria,
  primarysource.qualification AS qualification, primarysource.reportercountry AS reportercountry,
  sender.sendertype AS sendertype, sender.senderorganization AS senderorganization,
  patient.patientonsetage AS patientonsetage, patient.patientonsetageunit AS patientonsetageunit,
  patient.patientsex AS patientsex, patient.patientweight AS patientweight, patient.patientagegroup AS patientagegroup,
  patient.patientdeath.patientdeathdate AS patientdeathdate, patient.patientdeath.patientdeathdateformat AS patientdeathdateformat,
  patient.summary.narrativeincludeclinical AS narrativeincludeclinical
FROM r
