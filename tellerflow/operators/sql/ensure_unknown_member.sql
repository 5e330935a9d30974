-- The product dimension plus the Unknown member when it is missing.
SELECT product_key, account_number, product_type, account_status, credit_limit, loan_amount, account_balance
FROM dim_product
UNION ALL
SELECT COALESCE(max(product_key), 0) + 1, 'UNKNOWN', 'Unknown', 'Unknown',
       CAST(NULL AS DECIMAL(18, 2)), CAST(NULL AS DECIMAL(18, 2)), CAST(NULL AS DECIMAL(18, 2))
FROM dim_product
HAVING count(*) FILTER (WHERE account_number = 'UNKNOWN') = 0
