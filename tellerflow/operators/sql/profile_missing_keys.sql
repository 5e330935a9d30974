-- Rows whose client number is NULL or blank after trimming spaces.
SELECT count(*) FILTER (WHERE NULLIF(trim(client_number, ' '), '') IS NULL) AS missing_client_numbers
FROM activity_extract
