-- with: tx, tt
SELECT source, Year, PaymentStatus, count(*) AS lines,
  CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS billed,
  CAST(sum(CAST(PaidAmount AS DECIMAL(38, 10))) AS DOUBLE) AS paid
FROM tt GROUP BY ALL
