-- with: snap_first, pt
SELECT * EXCLUDE (rn), CAST(row_number() OVER (ORDER BY unified_patient_id) AS BIGINT) AS patient_sk FROM (
  SELECT *, (SELECT batch FROM snap) AS effective_date, DATE '2099-12-31' AS expiry_date, true AS is_current,
    CAST(1 AS INTEGER) AS version,
    row_number() OVER (PARTITION BY lower(regexp_replace(unified_patient_id, '^\s+|\s+$', '', 'g'))
                       ORDER BY ModifiedDate DESC, unified_patient_id) AS rn
  FROM pt)
WHERE rn = 1
