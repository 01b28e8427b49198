-- with: tx, tt
SELECT source, TransactionID, TransactionKey FROM tt
