-- Rows of the raw extract.
SELECT count(*) AS total_rows FROM activity_extract
