-- The as-of date: the latest transaction date.
SELECT make_date(max(date_key) // 10000, (max(date_key) // 100) % 100, max(date_key) % 100) AS as_of
FROM fact_transaction
