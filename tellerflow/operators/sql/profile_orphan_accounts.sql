-- Transaction accounts with no enrollment row; a missing account is one group.
WITH enrolled AS (
    SELECT DISTINCT NULLIF(trim(account_number, ' '), '') AS account_number
    FROM activity_extract
    WHERE lower(trim(event_type, ' ')) = 'product enrollment' AND NULLIF(trim(account_number, ' '), '') IS NOT NULL
), tx AS (
    SELECT NULLIF(trim(account_number, ' '), '') AS account_number
    FROM activity_extract
    WHERE lower(trim(event_type, ' ')) = 'transaction'
)
SELECT account_number, count(*) AS transaction_count
FROM tx
WHERE account_number IS NULL OR account_number NOT IN (SELECT account_number FROM enrolled)
GROUP BY account_number
