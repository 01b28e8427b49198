-- with: tx, tt
SELECT source, TransactionID, CoveragePercent FROM tt
