-- Transaction count and signed value per calendar month and type.
SELECT CAST(date_key // 10000 AS INTEGER) AS year_number,
       CAST((date_key // 100) % 100 AS INTEGER) AS month_number,
       monthname(make_date(date_key // 10000, (date_key // 100) % 100, 1)) AS month_name,
       transaction_type,
       count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS total_transaction_value
FROM fact_transaction
GROUP BY ALL
