-- Staged enrollments standardised into typed product rows, owner dropped, duplicates collapsed.
SELECT DISTINCT
       NULLIF(trim(account_number, ' '), '') AS account_number,
       NULLIF(trim(product_type, ' '), '') AS product_type,
       NULLIF(trim(account_status, ' '), '') AS account_status,
       CASE WHEN regexp_full_match(trim(credit_limit, ' '), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(credit_limit, ' ') AS DECIMAL(18, 2)) END AS credit_limit,
       CASE WHEN regexp_full_match(trim(loan_amount, ' '), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(loan_amount, ' ') AS DECIMAL(18, 2)) END AS loan_amount,
       CASE WHEN regexp_full_match(trim(account_balance, ' '), '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(trim(account_balance, ' ') AS DECIMAL(18, 2)) END AS account_balance
FROM activity_extract
WHERE lower(trim(event_type, ' ')) = 'product enrollment' AND NULLIF(trim(account_number, ' '), '') IS NOT NULL
