SELECT DISTINCT * FROM (
  SELECT *, 'hospital_a' AS source FROM transactions_a
  UNION ALL
  SELECT *, 'hospital_b' AS source FROM transactions_b)
