-- with: tx, claims
WITH first AS (
  SELECT *, row_number() OVER (PARTITION BY source, ClaimID ORDER BY ServiceDate NULLS LAST, TransactionID) AS k,
    round(sum(Amount::DECIMAL(28, 10)) OVER (PARTITION BY source, ClaimID), 2)::DOUBLE AS ClaimAmount
  FROM tx WHERE ClaimID IS NOT NULL)
SELECT source, ClaimID, PatientID, ServiceDate, ClaimAmount, PayorID
FROM first
WHERE k = 1 AND ClaimAmount > 0 AND PayorID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM claims c WHERE c.source = first.source AND c.ClaimID = first.ClaimID)
  AND NOT EXISTS (SELECT 1 FROM claim_payments p WHERE p.source = first.source AND p.ClaimID = first.ClaimID)
