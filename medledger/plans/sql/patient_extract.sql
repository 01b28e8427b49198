-- with: snap_latest, pt
SELECT * FROM pe
