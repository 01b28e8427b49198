-- with: snap_latest, pt
SELECT
  lower(regexp_replace(unified_patient_id, '^\s+|\s+$', '', 'g')) AS unified_patient_id,
  lower(regexp_replace(Address, '^\s+|\s+$', '', 'g')) AS Address,
  lower(regexp_replace(PhoneNumber, '^\s+|\s+$', '', 'g')) AS PhoneNumber,
  lower(regexp_replace(FirstName, '^\s+|\s+$', '', 'g')) AS FirstName,
  lower(regexp_replace(LastName, '^\s+|\s+$', '', 'g')) AS LastName,
  lower(regexp_replace(MiddleName, '^\s+|\s+$', '', 'g')) AS MiddleName,
  lower(regexp_replace(SSN, '^\s+|\s+$', '', 'g')) AS SSN,
  lower(regexp_replace(Gender, '^\s+|\s+$', '', 'g')) AS Gender,
  CAST(DOB AS VARCHAR) AS DOB
FROM pt
