-- Distinct clients that transacted on a real account of each product type.
SELECT p.product_type, count(DISTINCT f.client_key) AS customer_count
FROM fact_transaction f JOIN dim_product p ON f.product_key = p.product_key
WHERE p.account_number <> 'UNKNOWN'
GROUP BY p.product_type
