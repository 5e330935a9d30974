-- Real accounts per product type with total balance and mean balance (half up to cents).
SELECT product_type,
       count(*) AS account_count,
       CAST(sum(account_balance) AS DECIMAL(38, 2)) AS total_account_balance,
       CASE WHEN count(account_balance) > 0 THEN
           CAST(CAST(sign(sum(account_balance))
                     * ((2 * abs(CAST(sum(account_balance) * 100 AS HUGEINT)) + count(account_balance))
                        // (2 * count(account_balance))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2))
       END AS average_account_balance
FROM dim_product
WHERE account_number <> 'UNKNOWN'
GROUP BY product_type
