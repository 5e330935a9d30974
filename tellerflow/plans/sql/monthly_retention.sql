-- Share of each month's transacting clients who transact again in the next calendar month.
WITH m AS (
    SELECT DISTINCT client_key,
           CAST(date_key // 10000 AS BIGINT) * 12 + CAST((date_key // 100) % 100 AS BIGINT) - 1 AS mi
    FROM fact_transaction
    WHERE date_key IS NOT NULL
)
SELECT make_date(a.mi // 12, a.mi % 12 + 1, 1) AS activity_month,
       count(*) AS active_customers,
       count(b.client_key) AS retained_customers,
       CAST(CAST((20000 * count(b.client_key) + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2))
           AS retention_rate_percentage
FROM m a LEFT JOIN m b ON a.client_key = b.client_key AND b.mi = a.mi + 1
GROUP BY a.mi
