-- Clients by completed years at the as-of date; no birth date counts as 65+.
WITH a AS (
    SELECT make_date(max(date_key) // 10000, (max(date_key) // 100) % 100, max(date_key) % 100) AS as_of
    FROM fact_transaction
), aged AS (
    SELECT c.date_of_birth AS dob, a.as_of, year(a.as_of) - year(c.date_of_birth) AS n
    FROM dim_client c, a
), banded AS (
    SELECT CASE
               WHEN dob IS NULL THEN '65+'
               WHEN age < 25 THEN 'Under 25'
               WHEN age < 35 THEN '25-34'
               WHEN age < 45 THEN '35-44'
               WHEN age < 55 THEN '45-54'
               WHEN age < 65 THEN '55-64'
               ELSE '65+'
           END AS age_band
    FROM (
        SELECT dob,
               CASE WHEN CAST(dob + to_years(CAST(n AS INTEGER)) AS DATE) > as_of THEN n - 1 ELSE n END AS age
        FROM aged
    )
)
SELECT age_band, count(*) AS customer_count FROM banded GROUP BY age_band
