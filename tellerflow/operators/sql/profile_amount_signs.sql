-- Sign convention of valid amounts per raw transaction type.
WITH t AS (
    SELECT transaction_type,
           CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18, 2)) END AS amount
    FROM activity_extract
    WHERE lower(trim(event_type, ' ')) = 'transaction'
)
SELECT transaction_type,
       count(*) AS transaction_count,
       count(*) FILTER (WHERE amount > 0) AS positive_amounts,
       count(*) FILTER (WHERE amount < 0) AS negative_amounts,
       count(*) FILTER (WHERE amount = 0) AS zero_amounts,
       min(amount) AS minimum_amount,
       max(amount) AS maximum_amount
FROM t
GROUP BY transaction_type
