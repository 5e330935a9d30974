WITH stats AS (
    SELECT product_key, count(*) AS n, sum(abs(amount)) AS total
    FROM fact_transaction WHERE amount IS NOT NULL GROUP BY product_key
),
flagged AS (
    SELECT f.*, p.account_number
    FROM fact_transaction f
    JOIN stats s USING (product_key)
    JOIN dim_product p USING (product_key)
    WHERE p.account_number <> 'UNKNOWN' AND abs(f.amount) * s.n >= 3 * s.total
)
SELECT
    f.transaction_key,
    c.client_number,
    f.account_number,
    f.date_key,
    f.channel,
    f.amount,
    l.outcome AS case_outcome,
    (SELECT count(*) FROM fact_transaction e
     WHERE e.product_key = f.product_key AND e.date_key < f.date_key
       AND e.channel IS NOT DISTINCT FROM f.channel) AS earlier_channel_uses,
    (SELECT count(*) FROM fact_transaction e JOIN fraud_labels k ON k.transaction_key = e.transaction_key
     WHERE e.product_key = f.product_key AND e.date_key < f.date_key AND k.outcome = 'Confirmed') AS earlier_confirmed_cases,
    (SELECT min(i.date_key) FROM fact_interaction i
     WHERE i.client_key = f.client_key AND i.interaction_type = 'Fraud Report'
       AND i.date_key >= f.date_key) AS fraud_report_date_key
FROM flagged f
LEFT JOIN dim_client c ON c.client_key = f.client_key
LEFT JOIN fraud_labels l ON l.transaction_key = f.transaction_key
