-- with: tx, tt
, as_of_day AS (SELECT max(ModifiedDate) AS d FROM raw_tx)
SELECT source,
  CASE WHEN ServiceDate IS NULL THEN 'unknown'
       WHEN date_diff('day', ServiceDate, (SELECT d FROM as_of_day)) <= 30 THEN '0-30'
       WHEN date_diff('day', ServiceDate, (SELECT d FROM as_of_day)) <= 60 THEN '31-60'
       WHEN date_diff('day', ServiceDate, (SELECT d FROM as_of_day)) <= 90 THEN '61-90'
       WHEN date_diff('day', ServiceDate, (SELECT d FROM as_of_day)) <= 120 THEN '91-120'
       ELSE '>120' END AS bucket,
  count(*) AS lines,
  CAST(sum(CAST(Amount AS DECIMAL(38, 10)) - coalesce(CAST(PaidAmount AS DECIMAL(38, 10)), 0)) AS DOUBLE)
    AS open_balance
FROM tt WHERE PaymentStatus IN ('Pending', 'Partial') AND Amount > 0
GROUP BY ALL
