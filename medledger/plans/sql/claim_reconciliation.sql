-- with: tx, claims
, latest AS (
  SELECT source, ClaimID,
    CASE WHEN regexp_full_match(regexp_replace(ClaimAmount, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(regexp_replace(ClaimAmount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS claim_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY source, ClaimID
          ORDER BY file_modified DESC, file_name DESC, line_no DESC) AS rn
        FROM claims WHERE source IS NOT NULL AND ClaimID IS NOT NULL)
  WHERE rn = 1),
lines AS (
  SELECT source, ClaimID, CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS lines_amount
  FROM tx GROUP BY ALL)
SELECT l.source, l.ClaimID, claim_amount, lines_amount, claim_amount - lines_amount AS difference,
  abs(CAST(claim_amount AS DECIMAL(38, 10)) - CAST(lines_amount AS DECIMAL(38, 10))) <= 0.01 AS matches
FROM latest l JOIN lines t ON l.source = t.source AND l.ClaimID = t.ClaimID
