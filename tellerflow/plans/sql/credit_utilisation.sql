-- Credit cards with a positive limit whose balance is at least 90% of it.
SELECT count(*) AS total_credit_card_accounts,
       count(*) FILTER (WHERE account_balance >= 0.90 * credit_limit) AS accounts_within_90_percent,
       CASE WHEN count(*) > 0 THEN
           CAST(CAST((20000 * count(*) FILTER (WHERE account_balance >= 0.90 * credit_limit) + count(*))
                     // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(5, 2))
       END AS percentage_within_90_percent
FROM dim_product
WHERE product_type = 'Credit Card' AND credit_limit > 0
