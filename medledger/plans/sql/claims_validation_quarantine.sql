-- with: claims
, v AS (
  SELECT file_name, line_no, ClaimID, PatientID, source,
    regexp_replace(ServiceDate, '^\s+|\s+$', '', 'g') AS sd, ServiceDate,
    regexp_replace(ClaimAmount, '^\s+|\s+$', '', 'g') AS amt, ClaimAmount
  FROM claims)
SELECT file_name, line_no, 'missing_claim_id' AS rule FROM v WHERE ClaimID IS NULL
UNION ALL SELECT file_name, line_no, 'missing_patient_id' FROM v WHERE PatientID IS NULL
UNION ALL SELECT file_name, line_no, 'unknown_source' FROM v WHERE source IS NULL
UNION ALL SELECT file_name, line_no, 'bad_service_date' FROM v
  WHERE ServiceDate IS NOT NULL
    AND (NOT regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(sd, '%Y-%m-%d') IS NULL)
UNION ALL SELECT file_name, line_no, 'bad_amount' FROM v
  WHERE ClaimAmount IS NOT NULL AND NOT regexp_full_match(amt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
