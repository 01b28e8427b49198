-- with: claims
SELECT * EXCLUDE (file_modified) REPLACE (
  CASE WHEN regexp_full_match(regexp_replace(ServiceDate, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(regexp_replace(ServiceDate, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END
    AS ServiceDate)
FROM claims
