-- with: claims
SELECT f.file_name, f.status,
  CASE WHEN f.status = 'loaded' THEN (SELECT count(*) FROM claim_lines l WHERE l.file_name = f.file_name AND l.line_no > 1)
       ELSE 0 END AS data_lines
FROM cfiles f
