-- with: tx, tt
SELECT PayorID, count(*) AS lines,
  count(*) FILTER (WHERE PaymentStatus = 'Pending') AS pending,
  count(*) FILTER (WHERE PaymentStatus = 'Denied') AS denied,
  CASE WHEN count(*) - count(*) FILTER (WHERE PaymentStatus = 'Pending') > 0 THEN
    count(*) FILTER (WHERE PaymentStatus = 'Denied') /
    (count(*) - count(*) FILTER (WHERE PaymentStatus = 'Pending'))::DOUBLE END AS denial_rate
FROM tt GROUP BY PayorID
