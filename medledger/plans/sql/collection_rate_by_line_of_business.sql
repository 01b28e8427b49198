-- with: tx, tt
SELECT *, paid / billed AS collection_rate FROM (
  SELECT source, regexp_replace(LineOfBusiness, '^\s+|\s+$', '', 'g') AS LineOfBusiness, count(*) AS lines,
    CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS billed,
    CAST(sum(CAST(PaidAmount AS DECIMAL(38, 10))) AS DOUBLE) AS paid
  FROM tt WHERE Amount > 0 AND PaidAmount IS NOT NULL GROUP BY ALL)
