-- with: tx, tt
, base AS (SELECT * FROM tt WHERE Amount > 0 AND ProcedureCode IS NOT NULL),
ranked AS (
  SELECT ProcedureCode, Amount, row_number() OVER (PARTITION BY ProcedureCode ORDER BY Amount) AS rn,
    count(*) OVER (PARTITION BY ProcedureCode) AS n FROM base),
med AS (SELECT ProcedureCode, Amount AS median_amount FROM ranked WHERE rn = ceil(n / 2))
SELECT b.source, b.TransactionID, b.ProcedureCode, b.Amount, m.median_amount, b.Amount / m.median_amount AS ratio
FROM base b JOIN med m USING (ProcedureCode)
WHERE b.Amount > 20 * m.median_amount
