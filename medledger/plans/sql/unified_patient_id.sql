SELECT 'hospital_a' AS source, TransactionID, ModifiedDate, 'hospital_a_' || PatientID AS unified_patient_id
FROM transactions_a
UNION ALL
SELECT 'hospital_b', TransactionID, ModifiedDate, 'hospital_b_' || PatientID FROM transactions_b
