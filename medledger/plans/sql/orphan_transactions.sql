-- with: tx
, keys AS (
  SELECT lower(regexp_replace('hospital_a_' || PatientID, '^\s+|\s+$', '', 'g')) AS k FROM patients_a
  UNION SELECT lower(regexp_replace('hospital_b_' || ID, '^\s+|\s+$', '', 'g')) FROM patients_b)
SELECT source, TransactionID, unified_patient_id FROM tx
WHERE unified_patient_id IS NULL
   OR lower(regexp_replace(unified_patient_id, '^\s+|\s+$', '', 'g')) NOT IN (SELECT k FROM keys WHERE k IS NOT NULL)
