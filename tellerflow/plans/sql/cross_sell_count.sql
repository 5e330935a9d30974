-- Clients holding Savings but no Credit Card, judged by transactions on real accounts.
WITH held AS (
    SELECT f.client_key,
           max(CASE WHEN p.product_type = 'Savings' THEN 1 ELSE 0 END) AS has_savings,
           max(CASE WHEN p.product_type = 'Credit Card' THEN 1 ELSE 0 END) AS has_card
    FROM fact_transaction f JOIN dim_product p ON f.product_key = p.product_key
    WHERE p.account_number <> 'UNKNOWN'
    GROUP BY f.client_key
)
SELECT count(*) AS savings_without_credit_card FROM held WHERE has_savings = 1 AND has_card = 0
