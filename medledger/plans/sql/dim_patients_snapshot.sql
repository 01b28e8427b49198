-- with: snap_latest, pt
SELECT row_number() OVER (ORDER BY unified_patient_id) AS patient_sk, unified_patient_id, FirstName, LastName,
  MiddleName, Gender, DOB, SSN, PhoneNumber, Address, source
FROM pt
