WITH codes AS (
  SELECT ProcedureCode FROM transactions_a WHERE ProcedureCode IS NOT NULL
  UNION ALL SELECT ProcedureCode FROM transactions_b WHERE ProcedureCode IS NOT NULL),
per AS (SELECT ProcedureCode, count(*) AS est_count FROM codes GROUP BY 1)
SELECT * FROM per WHERE est_count >= 0.01 * (SELECT count(*) FROM codes)
