-- with: tx
SELECT source, ServiceDate, count(*) AS lines,
  CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS billed,
  CAST(sum(CAST(PaidAmount AS DECIMAL(38, 10))) AS DOUBLE) AS paid
FROM tx WHERE ServiceDate IS NOT NULL GROUP BY ALL
