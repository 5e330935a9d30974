-- Staged transactions with client and product keys, typed date key and amount; unknown clients dropped.
WITH t AS (
    SELECT NULLIF(trim(client_number, ' '), '') AS client_number,
           NULLIF(trim(account_number, ' '), '') AS account_number,
           CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(event_date, ' ') AS DATE) END AS d,
           NULLIF(trim(transaction_type, ' '), '') AS transaction_type,
           NULLIF(trim(channel, ' '), '') AS channel,
           CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18, 2)) END AS amount
    FROM activity_extract
    WHERE lower(trim(event_type, ' ')) = 'transaction'
)
SELECT c.client_key,
       COALESCE(p.product_key, (SELECT max(product_key) FROM dim_product WHERE account_number = 'UNKNOWN')) AS product_key,
       CAST(year(t.d) * 10000 + month(t.d) * 100 + day(t.d) AS INTEGER) AS date_key,
       t.transaction_type, t.channel, t.amount
FROM t
JOIN dim_client c ON t.client_number = c.client_number
LEFT JOIN dim_product p ON t.account_number = p.account_number
