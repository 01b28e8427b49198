SELECT regexp_replace(cpt_code, '^\s+|\s+$', '', 'g') AS ProcedureCode, description AS ProcedureDescription
FROM cpt_codes
