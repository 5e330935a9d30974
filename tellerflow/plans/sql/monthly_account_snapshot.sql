-- Month-end view of every real account from its first transaction to the latest month with any transaction.
WITH f AS (
    SELECT p.account_number, f.amount,
           make_date(f.date_key // 10000, (f.date_key // 100) % 100, 1) AS month
    FROM fact_transaction f JOIN dim_product p ON f.product_key = p.product_key
    WHERE p.account_number <> 'UNKNOWN'
), latest AS (
    SELECT make_date(max(date_key) // 10000, (max(date_key) // 100) % 100, 1) AS month FROM fact_transaction
), grid AS (
    SELECT account_number, CAST(unnest(generate_series(min(f.month), any_value(latest.month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM f, latest
    GROUP BY account_number
), monthly AS (
    SELECT account_number, month, count(*) AS n,
           COALESCE(sum(amount) FILTER (amount > 0), 0) AS money_in,
           COALESCE(sum(amount) FILTER (amount < 0), 0) AS money_out
    FROM f GROUP BY 1, 2
)
SELECT account_number, month, COALESCE(n, 0) AS transaction_count,
       CAST(COALESCE(money_in, 0) AS DECIMAL(38, 2)) AS money_in,
       CAST(COALESCE(money_out, 0) AS DECIMAL(38, 2)) AS money_out,
       CAST(sum(COALESCE(money_in, 0) + COALESCE(money_out, 0)) OVER (PARTITION BY account_number ORDER BY month)
           AS DECIMAL(38, 2)) AS net_to_date
FROM grid LEFT JOIN monthly USING (account_number, month)
