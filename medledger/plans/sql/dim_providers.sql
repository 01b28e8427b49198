-- with: tx
SELECT row_number() OVER (ORDER BY ProviderID NULLS LAST) AS provider_sk, ProviderID
FROM (SELECT DISTINCT ProviderID FROM tx)
