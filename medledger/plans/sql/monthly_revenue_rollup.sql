-- with: tx, tt
SELECT CAST(CASE grouping(source, Year, Month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
    AS level,
  source, Year, Month, count(*) AS lines,
  CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS billed,
  CAST(sum(CAST(PaidAmount AS DECIMAL(38, 10))) AS DOUBLE) AS paid
FROM tt WHERE ServiceDate IS NOT NULL
GROUP BY ROLLUP (source, Year, Month)
