-- with: snap_latest, pt
SELECT * REPLACE (
  CASE WHEN length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) >= 10 THEN
    '+1-' || substr(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) - 9, 3)
    || '-' || substr(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) - 6, 3)
    || '-' || substr(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), length(regexp_replace(PhoneNumber, '[^0-9]', '', 'g')) - 3, 4)
  END AS PhoneNumber)
FROM pe
