-- with: tx
SELECT * FROM tx
