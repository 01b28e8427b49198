-- with: tx
WITH v AS (SELECT DISTINCT lower(trim(unified_patient_id)) AS p, upper(trim(ProviderID)) AS pr, ServiceDate AS d FROM tx
      WHERE ProviderID IS NOT NULL AND ServiceDate IS NOT NULL)
SELECT a.pr AS from_provider, b.pr AS to_provider, count(DISTINCT a.p) AS patients
FROM v a JOIN v b ON a.p = b.p AND a.pr <> b.pr AND b.d BETWEEN a.d AND a.d + 30 GROUP BY ALL
