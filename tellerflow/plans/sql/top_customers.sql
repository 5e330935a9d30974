-- The 20 clients with the highest signed value over (as-of minus one year, as-of].
WITH a AS (
    SELECT make_date(max(date_key) // 10000, (max(date_key) // 100) % 100, max(date_key) % 100) AS as_of
    FROM fact_transaction
), w AS (
    SELECT year(lo) * 10000 + month(lo) * 100 + day(lo) AS low_key,
           year(as_of) * 10000 + month(as_of) * 100 + day(as_of) AS high_key
    FROM (SELECT as_of, CAST(as_of - INTERVAL 12 MONTH AS DATE) AS lo FROM a)
)
SELECT c.client_number, c.first_name, c.last_name,
       count(*) AS transaction_count,
       CAST(sum(f.amount) AS DECIMAL(38, 2)) AS total_transaction_value,
       CAST(sum(abs(f.amount)) AS DECIMAL(38, 2)) AS total_transaction_activity
FROM fact_transaction f JOIN dim_client c ON f.client_key = c.client_key, w
WHERE f.date_key > w.low_key AND f.date_key <= w.high_key
GROUP BY c.client_key, c.client_number, c.first_name, c.last_name
ORDER BY total_transaction_value DESC NULLS LAST, c.client_number
LIMIT 20
