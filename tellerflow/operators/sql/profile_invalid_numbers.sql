-- Present money values that are not an optional minus, digits and optional decimals fitting decimal(18,2).
SELECT count(*) FILTER (WHERE NULLIF(trim(amount, ' '), '') IS NOT NULL
                          AND NOT (regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]+)?')
                                   AND TRY_CAST(trim(amount, ' ') AS DECIMAL(18, 2)) IS NOT NULL)) AS invalid_amount,
       count(*) FILTER (WHERE NULLIF(trim(credit_limit, ' '), '') IS NOT NULL
                          AND NOT (regexp_full_match(trim(credit_limit, ' '), '-?[0-9]+(\.[0-9]+)?')
                                   AND TRY_CAST(trim(credit_limit, ' ') AS DECIMAL(18, 2)) IS NOT NULL))
           AS invalid_credit_limit,
       count(*) FILTER (WHERE NULLIF(trim(loan_amount, ' '), '') IS NOT NULL
                          AND NOT (regexp_full_match(trim(loan_amount, ' '), '-?[0-9]+(\.[0-9]+)?')
                                   AND TRY_CAST(trim(loan_amount, ' ') AS DECIMAL(18, 2)) IS NOT NULL))
           AS invalid_loan_amount,
       count(*) FILTER (WHERE NULLIF(trim(account_balance, ' '), '') IS NOT NULL
                          AND NOT (regexp_full_match(trim(account_balance, ' '), '-?[0-9]+(\.[0-9]+)?')
                                   AND TRY_CAST(trim(account_balance, ' ') AS DECIMAL(18, 2)) IS NOT NULL))
           AS invalid_account_balance
FROM activity_extract
