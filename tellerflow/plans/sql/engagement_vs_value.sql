-- Clients by number of interactions, with total and mean absolute transaction value.
WITH v AS (
    SELECT c.client_key, COALESCE(s.v, 0) AS value
    FROM dim_client c
    LEFT JOIN (SELECT client_key, sum(abs(amount)) AS v FROM fact_transaction GROUP BY client_key) s
      ON c.client_key = s.client_key
), i AS (
    SELECT client_key, count(*) AS n FROM fact_interaction GROUP BY client_key
), g AS (
    SELECT CASE
               WHEN COALESCE(i.n, 0) = 0 THEN '0 interactions'
               WHEN i.n <= 2 THEN '1-2 interactions'
               WHEN i.n <= 5 THEN '3-5 interactions'
               ELSE '6+ interactions'
           END AS interaction_group,
           v.value
    FROM v LEFT JOIN i ON v.client_key = i.client_key
)
SELECT interaction_group,
       count(*) AS customer_count,
       CAST(CAST(sign(sum(value)) * ((2 * abs(CAST(sum(value) * 100 AS HUGEINT)) + count(*)) // (2 * count(*)))
                 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS average_transaction_value,
       CAST(sum(value) AS DECIMAL(38, 2)) AS total_transaction_value
FROM g
GROUP BY interaction_group
