-- with: tx
SELECT source, TransactionID, 'invalid_amount' AS rule FROM tx WHERE Amount <= 0
UNION ALL
SELECT source, TransactionID, 'invalid_service_date' FROM tx WHERE ServiceDate IS NULL
