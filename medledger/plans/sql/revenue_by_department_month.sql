-- with: tx, tt
SELECT g.DeptID, g.month, d.Name, g.lines, g.billed, g.paid FROM (
  SELECT DeptID, CAST(date_trunc('month', ServiceDate) AS DATE) AS month, count(*) AS lines,
    CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS billed,
    CAST(sum(CAST(PaidAmount AS DECIMAL(38, 10))) AS DOUBLE) AS paid
  FROM tt WHERE ServiceDate IS NOT NULL GROUP BY ALL) g
LEFT JOIN departments d ON g.DeptID = d.DeptID
