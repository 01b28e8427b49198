-- with: tx, tt
SELECT source, EncounterID, count(*) AS lines,
  CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS billed,
  CAST(sum(CAST(PaidAmount AS DECIMAL(38, 10))) AS DOUBLE) AS paid,
  count(*) FILTER (WHERE PaymentStatus = 'Denied') AS denied_lines,
  count(*) FILTER (WHERE PaymentStatus = 'Pending') AS pending_lines,
  min(ServiceDate) AS first_service, max(ServiceDate) AS last_service
FROM tt GROUP BY ALL
