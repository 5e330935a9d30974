-- Four equal-count tiers of all clients by absolute transaction value.
WITH v AS (
    SELECT c.client_key, COALESCE(s.v, 0) AS value
    FROM dim_client c
    LEFT JOIN (SELECT client_key, sum(abs(amount)) AS v FROM fact_transaction GROUP BY client_key) s
      ON c.client_key = s.client_key
), t AS (
    SELECT value, ntile(4) OVER (ORDER BY value, client_key) AS tile FROM v
)
SELECT CASE tile
           WHEN 1 THEN 'Tier 1 - Low Value'
           WHEN 2 THEN 'Tier 2 - Medium Value'
           WHEN 3 THEN 'Tier 3 - High Value'
           ELSE 'Tier 4 - Very High Value'
       END AS value_tier,
       count(*) AS customer_count,
       CAST(sum(value) AS DECIMAL(38, 2)) AS total_transaction_value
FROM t
GROUP BY tile
