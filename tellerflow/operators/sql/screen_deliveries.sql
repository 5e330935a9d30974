-- Rows of each delivery that break a warehouse rule: keys, one version per account, dates in the calendar, lengths.
WITH d AS (
    SELECT *, lower(trim(event_type, ' ')) AS kind,
           NULLIF(trim(client_number, ' '), '') AS client,
           NULLIF(trim(account_number, ' '), '') AS account,
           CASE WHEN regexp_full_match(trim(event_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(event_date, ' ') AS DATE) END AS event_day,
           CASE WHEN regexp_full_match(trim(signup_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(trim(signup_date, ' ') AS DATE) END AS signup_day
    FROM extract_increments
), enrolled AS (
    SELECT DISTINCT batch_number, account,
           NULLIF(trim(product_type, ' '), '') AS product_type, NULLIF(trim(account_status, ' '), '') AS status,
           CASE WHEN regexp_full_match(trim(credit_limit, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(credit_limit, ' ') AS DECIMAL(18, 2)) END AS credit_limit,
           CASE WHEN regexp_full_match(trim(loan_amount, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(loan_amount, ' ') AS DECIMAL(18, 2)) END AS loan_amount,
           CASE WHEN regexp_full_match(trim(account_balance, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(account_balance, ' ') AS DECIMAL(18, 2)) END AS balance
    FROM d
    WHERE kind = 'product enrollment' AND account IS NOT NULL
), conflicts AS (
    SELECT batch_number, account FROM enrolled GROUP BY 1, 2 HAVING count(*) > 1
), judged AS (
    SELECT batch_number,
           client IS NULL OR (kind = 'product enrollment' AND account IS NULL) AS missing_key,
           kind = 'product enrollment' AND (batch_number, account) IN (SELECT (batch_number, account) FROM conflicts)
               AS repeated_account,
           (kind IN ('transaction', 'crm interaction')
               AND NOT COALESCE(event_day BETWEEN DATE '2022-01-01' AND DATE '2026-12-31', false))
               OR signup_day NOT BETWEEN DATE '2022-01-01' AND DATE '2026-12-31' AS invalid_date,
           length(client) > 20 OR length(trim(first_name, ' ')) > 100 OR length(trim(last_name, ' ')) > 100
               OR length(lower(trim(email, ' '))) > 200 OR length(replace(mobile_number, ' ', '')) > 50
               OR length(trim(province, ' ')) > 100 OR length(trim(city, ' ')) > 100 OR length(account) > 20
               OR length(trim(product_type, ' ')) > 50 OR length(trim(account_status, ' ')) > 20
               OR length(trim(channel, ' ')) > 50 AS overlong
    FROM d
)
SELECT batch_number, count(*) AS rows_received,
       count(*) FILTER (missing_key) AS missing_keys,
       count(*) FILTER (repeated_account) AS repeated_accounts,
       count(*) FILTER (invalid_date) AS invalid_dates,
       count(*) FILTER (overlong) AS overlong_values,
       count(*) FILTER (COALESCE(missing_key, false) OR COALESCE(repeated_account, false)
                        OR COALESCE(invalid_date, false) OR COALESCE(overlong, false)) AS rows_quarantined
FROM judged
GROUP BY batch_number
