-- with: snap_latest, pt
SELECT unified_patient_id, DOB,
  CAST(floor(date_diff('day', DOB, (SELECT batch FROM snap)) / 365) AS INTEGER) AS Age FROM pe
