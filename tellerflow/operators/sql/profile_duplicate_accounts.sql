-- Accounts (trimmed) with two or more enrollment rows.
SELECT NULLIF(trim(account_number, ' '), '') AS account_number, count(*) AS enrollment_rows
FROM activity_extract
WHERE lower(trim(event_type, ' ')) = 'product enrollment' AND NULLIF(trim(account_number, ' '), '') IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
