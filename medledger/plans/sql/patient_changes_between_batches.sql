WITH pe_all AS (
  SELECT extracted_on, PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address,
         ModifiedDate, 'hospital_a' AS source, 'hospital_a_' || PatientID AS unified_patient_id
  FROM patients_a
  UNION ALL
  SELECT extracted_on, ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate,
         'hospital_b', 'hospital_b_' || ID
  FROM patients_b
),
b2 AS (SELECT max(extracted_on) AS d FROM pe_all),
b1 AS (SELECT max(extracted_on) AS d FROM pe_all WHERE extracted_on < (SELECT d FROM b2)),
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
  SELECT extracted_on, unified_patient_id, ModifiedDate, Address, SSN, Gender, DOB,
    CASE WHEN FirstName IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(FirstName, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS FirstName,
    CASE WHEN LastName IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(LastName, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS LastName,
    CASE WHEN MiddleName IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(MiddleName, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS MiddleName,
    CASE WHEN length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) >= 10 THEN
      '+1-' || substr(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) - 9, 3)
      || '-' || substr(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) - 6, 3)
      || '-' || substr(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) - 3, 4)
    END AS PhoneNumber
  FROM dedup
),
red AS (
  SELECT * EXCLUDE (rn), lower(regexp_replace(unified_patient_id, '^\s+|\s+$', '', 'g')) AS k FROM (
    SELECT *, row_number() OVER (
      PARTITION BY extracted_on, lower(regexp_replace(unified_patient_id, '^\s+|\s+$', '', 'g'))
      ORDER BY ModifiedDate DESC NULLS LAST, unified_patient_id) AS rn
    FROM clean)
  WHERE rn = 1
),
o AS (SELECT * FROM red WHERE extracted_on = (SELECT d FROM b1)),
n AS (SELECT * FROM red WHERE extracted_on = (SELECT d FROM b2)),
j AS (
  SELECT o.unified_patient_id AS old_id, n.unified_patient_id AS new_id,
    list_filter([
      CASE WHEN lower(regexp_replace(o.Address, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(n.Address, '^\s+|\s+$', '', 'g')) THEN 'Address' END,
      CASE WHEN lower(regexp_replace(o.PhoneNumber, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(n.PhoneNumber, '^\s+|\s+$', '', 'g')) THEN 'PhoneNumber' END,
      CASE WHEN lower(regexp_replace(o.FirstName, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(n.FirstName, '^\s+|\s+$', '', 'g')) THEN 'FirstName' END,
      CASE WHEN lower(regexp_replace(o.LastName, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(n.LastName, '^\s+|\s+$', '', 'g')) THEN 'LastName' END,
      CASE WHEN lower(regexp_replace(o.MiddleName, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(n.MiddleName, '^\s+|\s+$', '', 'g')) THEN 'MiddleName' END,
      CASE WHEN lower(regexp_replace(o.SSN, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(n.SSN, '^\s+|\s+$', '', 'g')) THEN 'SSN' END,
      CASE WHEN lower(regexp_replace(o.Gender, '^\s+|\s+$', '', 'g')) IS DISTINCT FROM lower(regexp_replace(n.Gender, '^\s+|\s+$', '', 'g')) THEN 'Gender' END,
      CASE WHEN o.DOB IS DISTINCT FROM n.DOB THEN 'DOB' END
    ], lambda x: x IS NOT NULL) AS diffs
  FROM o FULL OUTER JOIN n ON o.k = n.k
)
SELECT coalesce(new_id, old_id) AS unified_patient_id,
  CASE WHEN old_id IS NULL THEN 'new' WHEN new_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN old_id IS NOT NULL AND new_id IS NOT NULL THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
WHERE old_id IS NULL OR new_id IS NULL OR len(diffs) > 0
