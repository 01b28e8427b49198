SELECT DISTINCT file_name,
  CASE WHEN strpos(lower(file_name), 'hospital_a') > 0 THEN 'hospital_a'
       WHEN strpos(lower(file_name), 'hospital_b') > 0 THEN 'hospital_b' END AS source
FROM claim_lines
