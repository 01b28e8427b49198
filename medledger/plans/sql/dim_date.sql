-- with: tx
, d AS (
  SELECT VisitDate AS date FROM tx UNION SELECT ServiceDate FROM tx UNION SELECT PaidDate FROM tx)
SELECT row_number() OVER (ORDER BY date) AS date_sk, date, CAST(year(date) AS INTEGER) AS year,
  CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
  CAST(quarter(date) AS INTEGER) AS quarter, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
FROM d WHERE date IS NOT NULL
