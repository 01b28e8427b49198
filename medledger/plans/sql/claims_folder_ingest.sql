-- with: claims
SELECT * EXCLUDE (file_modified) FROM claims
