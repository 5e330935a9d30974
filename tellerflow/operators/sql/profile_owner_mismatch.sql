-- Accounts whose transacting client differs from an enrolled client (trimmed comparison, raw output).
WITH tx AS (
    SELECT account_number, client_number FROM activity_extract WHERE lower(trim(event_type, ' ')) = 'transaction'
), en AS (
    SELECT account_number, client_number FROM activity_extract WHERE lower(trim(event_type, ' ')) = 'product enrollment'
)
SELECT DISTINCT t.account_number, t.client_number AS transaction_client, e.client_number AS enrollment_client
FROM tx t JOIN en e ON trim(t.account_number, ' ') = trim(e.account_number, ' ')
WHERE NULLIF(trim(t.client_number, ' '), '') IS NOT NULL
  AND NULLIF(trim(e.client_number, ' '), '') IS NOT NULL
  AND trim(t.client_number, ' ') <> trim(e.client_number, ' ')
