-- with: tx, tt
SELECT source, upper(regexp_replace(PatientID, '^\s+|\s+$', '', 'g')) AS PatientID,
  count(DISTINCT EncounterID) AS visits, count(*) AS lines,
  CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS billed,
  CAST(sum(CAST(PaidAmount AS DECIMAL(38, 10))) AS DOUBLE) AS paid,
  min(ServiceDate) AS first_service, max(ServiceDate) AS last_service
FROM tt GROUP BY ALL
