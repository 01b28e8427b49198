-- with: claims
SELECT source, ClaimID, count(*) AS submissions, count(DISTINCT file_name) AS files,
  min(file_modified) AS first_seen, max(file_modified) AS last_seen
FROM claims WHERE source IS NOT NULL AND ClaimID IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
