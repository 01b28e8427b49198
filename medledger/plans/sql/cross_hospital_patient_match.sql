-- with: snap_latest, pt
, k AS (
  SELECT unified_patient_id, source, DOB, lower(regexp_replace(LastName, '^\s+|\s+$', '', 'g')) AS ln,
    regexp_replace(SSN, '[^0-9]', '', 'g') AS ssn
  FROM pt WHERE DOB IS NOT NULL AND length(regexp_replace(SSN, '[^0-9]', '', 'g')) = 9)
SELECT DISTINCT a.unified_patient_id AS a_patient_id, b.unified_patient_id AS b_patient_id
FROM k a JOIN k b ON a.DOB = b.DOB AND a.ln = b.ln AND a.ssn = b.ssn
WHERE a.source = 'hospital_a' AND b.source = 'hospital_b'
