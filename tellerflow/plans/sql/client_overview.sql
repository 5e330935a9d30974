-- One row per client: holdings, value, engagement, value tier and lifecycle segment.
WITH t AS (
    SELECT f.client_key, count(*) AS n, sum(f.amount) AS v, sum(abs(f.amount)) AS a, max(f.date_key) AS last_key,
           count(DISTINCT p.product_type) FILTER (p.account_number <> 'UNKNOWN') AS types
    FROM fact_transaction f LEFT JOIN dim_product p ON f.product_key = p.product_key
    GROUP BY 1
), i AS (
    SELECT client_key, count(*) AS n, count(*) FILTER (resolved_flag = 'Y') AS resolved, max(date_key) AS last_key
    FROM fact_interaction GROUP BY 1
), k AS (
    SELECT max(make_date(date_key // 10000, (date_key // 100) % 100, date_key % 100)) AS as_of FROM fact_transaction
), joined AS (
    SELECT c.client_number, c.province, t.types, t.n AS transactions, t.v, COALESCE(t.a, 0) AS activity,
           make_date(t.last_key // 10000, (t.last_key // 100) % 100, t.last_key % 100) AS last_transaction,
           make_date(c.signup_date_key // 10000, (c.signup_date_key // 100) % 100, c.signup_date_key % 100) AS signup,
           i.n AS interactions, i.resolved,
           make_date(i.last_key // 10000, (i.last_key // 100) % 100, i.last_key % 100) AS last_interaction,
           ntile(4) OVER (ORDER BY COALESCE(t.a, 0), c.client_key) AS tile
    FROM dim_client c LEFT JOIN t ON c.client_key = t.client_key LEFT JOIN i ON c.client_key = i.client_key
)
SELECT client_number, province, COALESCE(types, 0) AS product_types, COALESCE(transactions, 0) AS transaction_count,
       CAST(COALESCE(v, 0) AS DECIMAL(38, 2)) AS total_value, CAST(activity AS DECIMAL(38, 2)) AS total_activity,
       last_transaction AS last_transaction_date, COALESCE(interactions, 0) AS interaction_count,
       COALESCE(resolved, 0) AS resolved_interactions, last_interaction AS last_interaction_date,
       CASE tile WHEN 1 THEN 'Tier 1 - Low Value' WHEN 2 THEN 'Tier 2 - Medium Value'
                 WHEN 3 THEN 'Tier 3 - High Value' ELSE 'Tier 4 - Very High Value' END AS value_tier,
       CASE WHEN signup >= as_of - INTERVAL 90 DAY THEN 'New'
            WHEN last_transaction >= as_of - INTERVAL 90 DAY THEN 'Active'
            WHEN last_transaction >= as_of - INTERVAL 180 DAY THEN 'At risk'
            ELSE 'Dormant' END AS lifecycle_segment
FROM joined, k
