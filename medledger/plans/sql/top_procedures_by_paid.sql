-- with: tx, tt, cpt
, per AS (
  SELECT ProcedureCode, count(*) AS lines,
    coalesce(CAST(sum(CAST(PaidAmount AS DECIMAL(38, 10))) AS DOUBLE), 0) AS paid
  FROM tt WHERE ProcedureCode IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY paid DESC, per.ProcedureCode) AS INTEGER) AS rank,
  per.ProcedureCode, coalesce(cpt.ProcedureDescription, 'Unknown Procedure') AS ProcedureDescription,
  lines, paid
FROM per LEFT JOIN cpt ON per.ProcedureCode = cpt.ProcedureCode
ORDER BY paid DESC, per.ProcedureCode LIMIT 10
