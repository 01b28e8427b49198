-- with: tx, tt
SELECT source, TransactionID, PaymentStatus FROM tt
