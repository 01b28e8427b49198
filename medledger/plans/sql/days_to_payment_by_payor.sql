-- with: tx, tt
, lags AS (
  SELECT PayorID, date_diff('day', ServiceDate, PaidDate) AS lag FROM tt
  WHERE PaidAmount > 0 AND ServiceDate IS NOT NULL AND PaidDate IS NOT NULL),
ranked AS (
  SELECT PayorID, lag, row_number() OVER (PARTITION BY PayorID ORDER BY lag) AS rn,
    count(*) OVER (PARTITION BY PayorID) AS n FROM lags)
SELECT PayorID, count(*) AS lines,
  CAST(max(lag) FILTER (WHERE rn = ceil(n / 2)) AS INTEGER) AS median_days,
  avg(lag) AS mean_days, CAST(max(lag) AS INTEGER) AS max_days
FROM ranked GROUP BY PayorID
