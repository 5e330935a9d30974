-- Transaction and enrollment pairs of one account whose product types disagree.
WITH tx AS (
    SELECT account_number, product_type FROM activity_extract WHERE lower(trim(event_type, ' ')) = 'transaction'
), en AS (
    SELECT account_number, product_type FROM activity_extract WHERE lower(trim(event_type, ' ')) = 'product enrollment'
)
SELECT trim(t.account_number, ' ') AS account_number,
       t.product_type AS transaction_product, e.product_type AS enrollment_product,
       count(*) AS affected_transactions
FROM tx t JOIN en e ON trim(t.account_number, ' ') = trim(e.account_number, ' ')
WHERE NULLIF(trim(t.product_type, ' '), '') IS NOT NULL
  AND NULLIF(trim(e.product_type, ' '), '') IS NOT NULL
  AND upper(trim(t.product_type, ' ')) <> upper(trim(e.product_type, ' '))
GROUP BY 1, 2, 3
