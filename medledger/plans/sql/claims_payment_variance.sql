-- with: tx
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY received_on DESC, file_name DESC) AS k
                     FROM claim_payments) WHERE k = 1),
f AS (SELECT source, ClaimID, PayorID, sum(coalesce(PaidAmount, 0)::DECIMAL(28, 10)) AS s FROM p
      WHERE ClaimID IS NOT NULL AND PayorID IS NOT NULL GROUP BY ALL),
l AS (SELECT source, ClaimID, PayorID, sum(coalesce(PaidAmount, 0)::DECIMAL(28, 10)) AS s FROM tx
      WHERE ClaimID IS NOT NULL AND PayorID IS NOT NULL GROUP BY ALL)
SELECT source, ClaimID, PayorID, coalesce(f.s, 0)::DOUBLE AS file_paid, coalesce(l.s, 0)::DOUBLE AS lines_paid,
  round(coalesce(f.s, 0) - coalesce(l.s, 0), 2)::DOUBLE AS difference
FROM f FULL JOIN l USING (source, ClaimID, PayorID) WHERE abs(coalesce(f.s, 0) - coalesce(l.s, 0)) > 0.005
