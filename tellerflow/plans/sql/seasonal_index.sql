-- Mean absolute monthly total per calendar month over the type's mean monthly total.
WITH monthly AS (
    SELECT transaction_type, date_key // 10000 AS y, CAST((date_key // 100) % 100 AS INTEGER) AS month_number,
           coalesce(CAST(abs(sum(amount)) AS DOUBLE), 0) AS v
    FROM fact_transaction
    WHERE transaction_type IS NOT NULL
    GROUP BY 1, 2, 3
), overall AS (
    SELECT transaction_type, avg(v) AS m FROM monthly GROUP BY 1
)
SELECT mo.transaction_type, mo.month_number, count(*) AS years_seen,
       CASE WHEN o.m <> 0 THEN avg(mo.v) / o.m END AS seasonal_index
FROM monthly mo JOIN overall o ON mo.transaction_type = o.transaction_type
GROUP BY mo.transaction_type, mo.month_number, o.m
