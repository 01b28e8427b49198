-- with: tx, cpt
, codes AS (SELECT DISTINCT CAST(ProcedureCode AS VARCHAR) AS ProcedureCode FROM tx)
SELECT c.ProcedureCode, row_number() OVER (ORDER BY c.ProcedureCode NULLS LAST) AS procedure_sk,
  coalesce(cpt.ProcedureDescription, 'Unknown Procedure') AS ProcedureDescription
FROM codes c LEFT JOIN cpt ON c.ProcedureCode = cpt.ProcedureCode
