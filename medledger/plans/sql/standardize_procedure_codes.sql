SELECT regexp_replace(upper(regexp_replace(cpt_code, '^\s+|\s+$', '', 'g')), '^\s+|\s+$', '', 'g') AS ProcedureCode,
  regexp_replace(CASE WHEN description IS NOT NULL THEN array_to_string(list_transform(
    regexp_extract_all(description, '\pL+|\PL+'), lambda x: upper(x[1]) || lower(x[2:])), '') END,
    '^\s+|\s+$', '', 'g') AS ProcedureDescription
FROM cpt_codes
