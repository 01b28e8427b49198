-- with: tx, claims
SELECT c.file_name, c.line_no, c.source, c.ClaimID FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM tx t WHERE t.source = c.source AND t.ClaimID = c.ClaimID)
