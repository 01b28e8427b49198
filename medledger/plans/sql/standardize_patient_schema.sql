SELECT PatientID, FirstName, LastName, MiddleName, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate,
  'hospital_a' AS source FROM patients_a
UNION ALL
SELECT ID, F_Name, L_Name, M_Name, SSN, PhoneNumber, Gender, DOB, Address, ModifiedDate, 'hospital_b'
FROM patients_b
