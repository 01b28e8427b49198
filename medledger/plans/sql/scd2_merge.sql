WITH pe_all AS (
  SELECT extracted_on, PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address,
         ModifiedDate, 'hospital_a' AS source, 'hospital_a_' || PatientID AS unified_patient_id
  FROM patients_a
  UNION ALL
  SELECT extracted_on, ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate,
         'hospital_b', 'hospital_b_' || ID
  FROM patients_b
),
b1 AS (SELECT min(extracted_on) AS d FROM pe_all),
b2 AS (SELECT min(extracted_on) AS d FROM pe_all WHERE extracted_on > (SELECT d FROM b1)),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY extracted_on, unified_patient_id
      ORDER BY ModifiedDate DESC NULLS LAST, PatientID ASC NULLS LAST, FirstName ASC NULLS LAST,
        LastName ASC NULLS LAST, MiddleName ASC NULLS LAST, SSN ASC NULLS LAST,
        PhoneNumber ASC NULLS LAST, Gender ASC NULLS LAST, CAST(DOB AS VARCHAR) ASC NULLS LAST,
        Address ASC NULLS LAST, source ASC NULLS LAST) AS rn
    FROM pe_all WHERE extracted_on IN ((SELECT d FROM b1), (SELECT d FROM b2)))
  WHERE rn = 1
),
clean AS (
  SELECT extracted_on, PatientID,
    CASE WHEN FirstName IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(FirstName, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS FirstName,
    CASE WHEN LastName IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(LastName, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS LastName,
    CASE WHEN MiddleName IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(MiddleName, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS MiddleName,
    SSN,
    CASE WHEN length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) >= 10 THEN
      '+1-' || substr(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) - 9, 3)
      || '-' || substr(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) - 6, 3)
      || '-' || substr(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) - 3, 4)
    END AS PhoneNumber,
    Gender, DOB, Address, ModifiedDate, source, unified_patient_id,
    CAST(floor(date_diff('day', DOB, extracted_on) / 365) AS INTEGER) AS Age
  FROM dedup
),
flagged AS (
  SELECT *, CAST((PatientID IS NULL OR FirstName IS NULL OR LastName IS NULL OR MiddleName IS NULL
    OR SSN IS NULL OR PhoneNumber IS NULL OR Gender IS NULL OR DOB IS NULL OR Address IS NULL
    OR ModifiedDate IS NULL OR source IS NULL OR unified_patient_id IS NULL OR Age IS NULL) AS INTEGER)
    AS DataQualityFlag
  FROM clean
),
red AS (
  SELECT * EXCLUDE (rn), lower(regexp_replace(unified_patient_id, '^\s+|\s+$', '', 'g')) AS k FROM (
    SELECT *, row_number() OVER (
      PARTITION BY extracted_on, lower(regexp_replace(unified_patient_id, '^\s+|\s+$', '', 'g'))
      ORDER BY ModifiedDate DESC NULLS LAST, unified_patient_id) AS rn
    FROM flagged)
  WHERE rn = 1
),
h AS (
  SELECT * EXCLUDE (extracted_on), extracted_on AS effective_date, DATE '2099-12-31' AS expiry_date,
    true AS is_current, CAST(1 AS INTEGER) AS version,
    CAST(row_number() OVER (ORDER BY unified_patient_id) AS BIGINT) AS patient_sk
  FROM red WHERE extracted_on = (SELECT d FROM b1)
),
b AS (SELECT * FROM red WHERE extracted_on = (SELECT d FROM b2)),
cmp AS (
  SELECT b.*, h.version AS h_version, h.k AS h_k,
    (lower(regexp_replace(b.Address, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(h.Address, '^\s+|\s+$', '', 'g'))
     OR lower(regexp_replace(b.PhoneNumber, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(h.PhoneNumber, '^\s+|\s+$', '', 'g'))
     OR lower(regexp_replace(b.FirstName, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(h.FirstName, '^\s+|\s+$', '', 'g'))
     OR lower(regexp_replace(b.LastName, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(h.LastName, '^\s+|\s+$', '', 'g'))
     OR lower(regexp_replace(b.MiddleName, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(h.MiddleName, '^\s+|\s+$', '', 'g'))
     OR lower(regexp_replace(b.SSN, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(h.SSN, '^\s+|\s+$', '', 'g'))
     OR lower(regexp_replace(b.Gender, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(h.Gender, '^\s+|\s+$', '', 'g'))
     OR b.DOB IS DISTINCT FROM h.DOB) AS differs
  FROM b LEFT JOIN h ON b.k = h.k
),
opened AS (
  SELECT * FROM cmp WHERE h_k IS NULL OR differs
)
SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate,
  source, unified_patient_id, Age, DataQualityFlag, effective_date,
  CASE WHEN k IN (SELECT k FROM opened WHERE h_k IS NOT NULL) THEN (SELECT d FROM b2) ELSE expiry_date END AS expiry_date,
  CASE WHEN k IN (SELECT k FROM opened WHERE h_k IS NOT NULL) THEN false ELSE is_current END AS is_current,
  version, patient_sk
FROM h
UNION ALL
SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate,
  source, unified_patient_id, Age, DataQualityFlag, (SELECT d FROM b2), DATE '2099-12-31', true,
  CAST(CASE WHEN h_k IS NULL THEN 1 ELSE h_version + 1 END AS INTEGER),
  (SELECT max(patient_sk) FROM h) + row_number() OVER (ORDER BY unified_patient_id)
FROM opened
