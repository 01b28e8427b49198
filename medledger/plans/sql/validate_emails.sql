SELECT extracted_on, PatientID, Email,
  coalesce(regexp_full_match(Email, '[\pL\pN_.\-]+@[\pL\pN_.\-]+\.[\pL\pN_]+'), false) AS EmailValid
FROM patients_a
