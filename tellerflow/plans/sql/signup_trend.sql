-- Least-squares slope and mean of monthly signups over the 24 complete months before the latest signup's month.
WITH latest AS (
    SELECT CAST(max(signup_date_key) // 10000 AS BIGINT) * 12 + CAST((max(signup_date_key) // 100) % 100 AS BIGINT) - 1
           AS li
    FROM dim_client
), counts AS (
    SELECT CAST(signup_date_key // 10000 AS BIGINT) * 12 + CAST((signup_date_key // 100) % 100 AS BIGINT) - 1 AS mi,
           count(*) AS n
    FROM dim_client WHERE signup_date_key IS NOT NULL GROUP BY 1
), grid AS (
    SELECT r.x, latest.li - 25 + r.x AS mi FROM latest, range(1, 25) r(x)
)
SELECT count(*) AS months,
       regr_slope(CAST(COALESCE(counts.n, 0) AS DOUBLE), CAST(grid.x AS DOUBLE)) AS slope,
       avg(CAST(COALESCE(counts.n, 0) AS DOUBLE)) AS mean_signups
FROM grid LEFT JOIN counts ON grid.mi = counts.mi
