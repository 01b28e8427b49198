-- with: snap_latest, pt
SELECT DISTINCT * FROM pe
