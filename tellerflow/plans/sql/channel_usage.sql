-- Transactions, signed value and absolute value per channel.
SELECT channel,
       count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total_transaction_value,
       CAST(sum(abs(amount)) AS DECIMAL(38, 2)) AS total_absolute_transaction_value
FROM fact_transaction
GROUP BY channel
