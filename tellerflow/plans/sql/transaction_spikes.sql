-- Real-account transactions at least three times their account's mean absolute amount.
WITH f AS (
    SELECT product_key, date_key, amount FROM fact_transaction WHERE amount IS NOT NULL
), s AS (
    SELECT product_key, count(*) AS n, sum(abs(amount)) AS sa FROM f GROUP BY product_key
)
SELECT p.account_number,
       make_date(f.date_key // 10000, (f.date_key // 100) % 100, f.date_key % 100) AS transaction_date,
       CAST(f.amount AS DECIMAL(18, 2)) AS transaction_value,
       CAST(CAST((2 * CAST(s.sa * 100 AS HUGEINT) + s.n) // (2 * s.n) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2))
           AS average_account_transaction,
       CASE WHEN s.sa > 0 THEN
           CAST(CAST((200 * CAST(abs(f.amount) * 100 AS HUGEINT) * s.n + CAST(s.sa * 100 AS HUGEINT))
                     // (2 * CAST(s.sa * 100 AS HUGEINT)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2))
       END AS times_above_average
FROM f JOIN s ON f.product_key = s.product_key JOIN dim_product p ON f.product_key = p.product_key
WHERE p.account_number <> 'UNKNOWN' AND abs(f.amount) * s.n >= 3 * s.sa
