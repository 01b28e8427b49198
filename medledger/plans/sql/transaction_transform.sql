-- with: tx, tt
SELECT * FROM tt
