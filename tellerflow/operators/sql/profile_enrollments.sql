-- Enrollment rows by raw product type and account status.
SELECT product_type, account_status, count(*) AS enrollment_count
FROM activity_extract
WHERE lower(trim(event_type, ' ')) = 'product enrollment'
GROUP BY product_type, account_status
