-- Signups per calendar month on or after the latest signup date minus 24 months.
WITH s AS (
    SELECT CAST(make_date(max(signup_date_key) // 10000, (max(signup_date_key) // 100) % 100, max(signup_date_key) % 100)
                - INTERVAL 24 MONTH AS DATE) AS since
    FROM dim_client
)
SELECT CAST(signup_date_key // 10000 AS INTEGER) AS year_number,
       CAST((signup_date_key // 100) % 100 AS INTEGER) AS month_number,
       monthname(make_date(signup_date_key // 10000, (signup_date_key // 100) % 100, 1)) AS month_name,
       count(*) AS signup_count
FROM dim_client, s
WHERE signup_date_key IS NOT NULL
  AND signup_date_key >= year(s.since) * 10000 + month(s.since) * 100 + day(s.since)
GROUP BY ALL
