-- with: snap_latest, pt
SELECT * REPLACE (
  CASE WHEN FirstName IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(FirstName, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS FirstName,
  CASE WHEN LastName IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(LastName, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS LastName,
  CASE WHEN MiddleName IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(MiddleName, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END AS MiddleName)
FROM pe
