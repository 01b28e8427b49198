-- with: snap_latest, pt
SELECT *, CAST((PatientID IS NULL OR FirstName IS NULL OR LastName IS NULL OR MiddleName IS NULL
    OR SSN IS NULL OR PhoneNumber IS NULL OR Gender IS NULL OR DOB IS NULL OR Address IS NULL
    OR ModifiedDate IS NULL OR source IS NULL OR unified_patient_id IS NULL) AS INTEGER) AS DataQualityFlag
FROM pe
