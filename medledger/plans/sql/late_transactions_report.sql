-- with: tx
SELECT source, CAST(date_trunc('month', InsertDate) AS DATE) AS insert_month, count(*) AS late_lines,
  CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS late_amount,
  CAST(max(date_diff('day', ServiceDate, InsertDate)) AS INTEGER) AS max_lag_days
FROM tx WHERE ServiceDate IS NOT NULL AND date_diff('day', ServiceDate, InsertDate) > 30
GROUP BY ALL
