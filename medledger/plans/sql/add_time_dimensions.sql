-- with: tx, tt
SELECT source, TransactionID, ServiceDate, Year, Month, Quarter, Weekday FROM tt
