-- Clients whose last transaction is within 90 days of the as-of date.
WITH a AS (
    SELECT CAST(make_date(max(date_key) // 10000, (max(date_key) // 100) % 100, max(date_key) % 100)
                - INTERVAL 90 DAY AS DATE) AS since
    FROM fact_transaction
), last AS (
    SELECT client_key, max(date_key) AS last_key FROM fact_transaction GROUP BY client_key
)
SELECT CASE WHEN l.last_key >= year(a.since) * 10000 + month(a.since) * 100 + day(a.since)
            THEN 'Active' ELSE 'Not Active' END AS activity_status,
       count(*) AS customer_count
FROM dim_client c LEFT JOIN last l ON c.client_key = l.client_key, a
GROUP BY 1
