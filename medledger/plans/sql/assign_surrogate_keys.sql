-- with: tx
SELECT source, TransactionID, row_number() OVER (ORDER BY source, TransactionID) AS sk FROM tx
