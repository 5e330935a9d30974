-- Clients that transacted on real accounts of two or more product types.
SELECT count(*) AS customers_with_multiple_product_types
FROM (
    SELECT f.client_key
    FROM fact_transaction f JOIN dim_product p ON f.product_key = p.product_key
    WHERE p.account_number <> 'UNKNOWN'
    GROUP BY f.client_key
    HAVING count(DISTINCT p.product_type) >= 2
)
