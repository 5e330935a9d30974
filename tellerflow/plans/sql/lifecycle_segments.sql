-- New, Active, At risk or Dormant, first rule that holds, against the as-of date.
WITH a AS (
    SELECT make_date(max(date_key) // 10000, (max(date_key) // 100) % 100, max(date_key) % 100) AS as_of
    FROM fact_transaction
), k AS (
    SELECT year(r) * 10000 + month(r) * 100 + day(r) AS recent_key,
           year(k) * 10000 + month(k) * 100 + day(k) AS risk_key
    FROM (SELECT CAST(as_of - INTERVAL 90 DAY AS DATE) AS r, CAST(as_of - INTERVAL 180 DAY AS DATE) AS k FROM a)
), last AS (
    SELECT client_key, max(date_key) AS last_key FROM fact_transaction GROUP BY client_key
)
SELECT CASE
           WHEN c.signup_date_key >= k.recent_key THEN 'New'
           WHEN l.last_key >= k.recent_key THEN 'Active'
           WHEN l.last_key >= k.risk_key THEN 'At risk'
           ELSE 'Dormant'
       END AS lifecycle_segment,
       count(*) AS customer_count
FROM dim_client c LEFT JOIN last l ON c.client_key = l.client_key, k
GROUP BY 1
