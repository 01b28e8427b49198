-- with: tx, claims
WITH t AS (
  SELECT source, ClaimID, min(ServiceDate) AS serviced_on, round(sum(Amount::DECIMAL(28, 10)), 2)::DOUBLE AS billed
  FROM tx GROUP BY ALL),
f AS (
  SELECT source, ClaimID, count(DISTINCT file_name) AS submissions, min(file_modified)::DATE AS submitted_on
  FROM claims GROUP BY ALL),
a AS (SELECT source, ClaimID, min(received_on) AS answered_on FROM claim_payments GROUP BY ALL),
p AS (
  SELECT source, ClaimID, round(sum(PaidAmount::DECIMAL(28, 10)), 2)::DOUBLE AS paid
  FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_on DESC, file_name DESC) AS k FROM claim_payments)
  WHERE k = 1 GROUP BY ALL)
SELECT source, ClaimID, serviced_on, coalesce(billed, 0) AS billed, coalesce(submissions, 0) AS submissions, submitted_on,
  answered_on, coalesce(paid, 0) AS paid
FROM t FULL JOIN f USING (source, ClaimID) FULL JOIN a USING (source, ClaimID) FULL JOIN p USING (source, ClaimID)
WHERE source IS NOT NULL AND ClaimID IS NOT NULL
