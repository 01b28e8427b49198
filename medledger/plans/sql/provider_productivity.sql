-- with: tx, tt
, per AS (
  SELECT upper(regexp_replace(ProviderID, '^\s+|\s+$', '', 'g')) AS p,
    count(DISTINCT (source, EncounterID)) AS encounters, count(*) AS lines,
    CAST(sum(CAST(Amount AS DECIMAL(38, 10))) AS DOUBLE) AS billed,
    CAST(sum(CAST(PaidAmount AS DECIMAL(38, 10))) AS DOUBLE) AS paid
  FROM tt WHERE ProviderID IS NOT NULL GROUP BY 1)
SELECT pr.ProviderID, pr.source, pr.Specialization, coalesce(per.encounters, 0) AS encounters,
  coalesce(per.lines, 0) AS lines, per.billed, per.paid
FROM providers pr LEFT JOIN per ON pr.ProviderID = per.p
