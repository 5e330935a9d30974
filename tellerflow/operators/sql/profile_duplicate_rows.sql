-- Rows repeated identically in all 23 columns, NULLs equal, with the group size.
SELECT *, count(*) AS duplicate_count FROM activity_extract GROUP BY ALL HAVING count(*) > 1
